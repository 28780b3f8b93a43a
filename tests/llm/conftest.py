import pytest

ODD_TEXTS = ["", None, "x", "Ünïcode wörds — “quoted”", "a\0b", " \n\t ", "word " * 3000, "tie tie tie", "tie tie tie"]


@pytest.fixture()
def odd_documents(spark):
    """Made-up documents: null and repeated ids, null, empty and very long texts, and clashing column names."""
    rows = [(k if k != 3 else None, text, None, "s", 1, "mine") for k, text in enumerate(ODD_TEXTS)]
    rows += [(1, None, "en", "s", 1, "mine"), (7, "tie tie tie", None, "s", 1, "mine"), (7, "another text with that id", "en", None, 1, "mine")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, found string")


@pytest.fixture()
def no_documents(odd_documents):
    return odd_documents.limit(0)
