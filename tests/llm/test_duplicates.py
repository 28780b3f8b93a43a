"""Near-duplicate groups and repeated passages against brute force over made-up and given documents."""

import hashlib
import random
import re

import numpy as np
import pytest

from shoplake.llm import near_duplicates, repeats
from shoplake.llm.suffixes import maximal_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {k: k + 32 for k in range(65, 91)}


def made_up(seed=1, families=12):
    """Families of copies with more and more words changed, chains of versions, shared passages, periodic text."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(400)]
    text = lambda n: " ".join(draw.choices(vocabulary, k=n))
    shared, rows = text(60), []
    for family in range(families):
        original = text(draw.randint(30, 300)).split()
        for copy in range(12):
            words = original[:]
            for _ in range(draw.randint(0, max(1, len(words) // 40))):
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
            if family % 3 == 0:
                original = words  # each version comes from the last
            rows.append(" ".join(words) + (" " + shared if copy % 4 == 0 else ""))
    rows += ["ab " * 200, "ab " * 150, "x" * 500, shared, shared + " " + shared, text(2), text(1), text(2).upper()]
    draw.shuffle(rows)
    return list(enumerate(rows))


def groups(rows, size, percent):
    """n_shingles and the smallest id within reach, from all pairs."""
    sets, root = {}, {}
    for k, text in rows:
        words = WORD.findall((text or "").translate(LOWER))
        sets[k] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
        root[k] = k
    find = lambda k: k if root[k] == k else find(root[k])
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[:i]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {k: (len(sets[k]), find(k)) for k in ids}


@pytest.mark.parametrize(("size", "percent"), [(3, 85), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, size, percent):
    rows = made_up()
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size, percent).collect()
    expected = groups(rows, size, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected
    assert len({root for _, root in expected.values()}) < len(rows) - 50


def test_pairs_among_pages_of_one_template(spark):
    """Made-up pages that are all a little less alike than the limit, but for pairs that are a little more alike."""
    draw = random.Random(8)
    template = [f"t{k}" for k in range(500)]
    own = lambda name, n: [f"{name}x{k}" for k in range(n)]
    rows = []
    for pair in range(200):
        both = own(f"p{pair}", 12)
        rows += [" ".join(template + both + own(f"p{pair}q{k}", 36)) for k in range(2)]
    draw.shuffle(rows)
    rows = list(enumerate(rows))
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = groups(rows, 3, 85)
    assert len({root for _, root in expected.values()}) == 200
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected


def test_components_of_chains_and_stars(spark):
    chain = [(k, k + 1) for k in range(100, 160)]
    star = [(7, k) for k in range(200, 260)]
    found = near_duplicates.components(spark.createDataFrame([*chain, *star, (7, 7), (300, 299)], "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(k, 100) for k in range(101, 161)} | {(k, 7) for k in range(200, 260)} | {(300, 299)}


def test_odd_rows_are_grouped(spark, odd_documents, no_documents):
    got = near_duplicates.near_duplicates(odd_documents).collect()
    assert len(got) == odd_documents.count()
    assert {(r.doc_id, r.component_id) for r in got if r.n_shingles == 0} == {(k, k) for k in (0, 1, 5)}
    assert {r.component_id for r in got if r.doc_id == 8} == {7}
    left = near_duplicates.without_near_duplicates(odd_documents)
    assert left.columns == odd_documents.columns
    assert sorted(r.text for r in left.collect() if r.doc_id in (7, 8)) == ["another text with that id", "tie tie tie"]
    assert near_duplicates.near_duplicates(no_documents).count() == 0


def without_repeats(rows):
    """What is left of each text, by looking at every string of 100 bytes in order."""
    seen, left = set(), {}
    for k, text in sorted(rows):
        raw = (text or "").encode()
        cover = np.zeros(len(raw) + 1, int)
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                cover[i] += 1
                cover[i + 100] -= 1
            seen.add(raw[i : i + 100])
        left[k] = np.frombuffer(raw, np.uint8)[np.cumsum(cover)[:-1] == 0].tobytes()
    return left


def test_repeats_equal_those_of_all_strings(spark):
    rows = made_up(seed=3)
    found = repeats.find_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    got = {r.doc_id: repeats.without(r.text, r.repeats) for r in found}
    expected = without_repeats(rows)
    assert got == expected and sum(map(len, expected.values())) < 0.7 * sum(len(text) for _, text in rows)


def test_anchors_with_many_stretches(spark):
    """One line within more different texts than are compared in one task."""
    draw = random.Random(5)
    line = "made-up notice that stands in every one of these documents, with different words before and behind it, always"
    other = lambda: "".join(draw.choices("abcdefghijklmnop ", k=150))
    rows = [(k, other() + line + other()) for k in range(repeats.CROWDED + 100)]
    found = repeats.find_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: repeats.without(r.text, r.repeats) for r in found.collect()} == without_repeats(rows)


def test_odd_rows_lose_only_repeats(spark, odd_documents, no_documents):
    got = repeats.cut_repeats(odd_documents)
    assert got.columns == odd_documents.columns and got.count() == odd_documents.count()
    assert {len(r.text) for r in got.collect() if r.doc_id == 6} == {5}  # one period of the repeated word
    assert repeats.cut_repeats(no_documents).count() == 0


def test_maximal_repeats_equal_all_substrings():
    draw = np.random.default_rng(0)
    for _ in range(10):
        base, texts = draw.integers(97, 100, 300, dtype=np.uint8), []
        for _ in range(6):
            a = draw.integers(0, 150)
            part = base[a : a + draw.integers(60, 150)].copy()
            part[draw.integers(0, len(part))] = draw.integers(97, 122)
            texts.append(part)
        data = np.concatenate([np.append(x, 0) for x in texts]).astype(np.uint8)
        left = np.concatenate([np.arange(len(x), -1, -1) for x in texts])
        raw, places = data.tobytes(), {}
        for i in range(len(data)):
            for n in range(70, left[i] + 1):
                places.setdefault(raw[i : i + n], []).append(i)
        ends = lambda s, at: ({raw[i - 1] if i and left[i - 1] else -i - 1 for i in at}, {raw[i + len(s)] if left[i] > len(s) else -i - 1 for i in at})
        expected = {(s, tuple(at)) for s, at in places.items() if len(at) > 1 and min(map(len, ends(s, at))) > 1}
        order, found = maximal_repeats(data, left, 70)
        assert {(raw[order[b] : order[b] + n], tuple(sorted(order[b:e].tolist()))) for n, b, e in found} == expected


def test_checksums_of_the_rest(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    rows = [tuple(r) for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()]
    got = {r.doc_id: r.kept_sha256 for r in repeats.repeated_passages(spark, base).collect()}
    assert got == {k: hashlib.sha256(rest).hexdigest() for k, rest in without_repeats(rows).items()}
