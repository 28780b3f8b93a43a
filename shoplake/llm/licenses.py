"""License notices in texts, found with built-in column functions only.

Two layers. Four fixed phrases are counted exactly, with their places. Beyond them, ordered signature
rules name licenses and their versions: a text is first searched for any word that license notices
use; only sentences with such a word are looked at, and a rule's pattern is tried only where its own
keyword stands. Where several rules match in a sentence, one whose match lies within another's gives
way, so "Lesser General Public License" isn't also taken for the General Public License; of rules that
match the same characters the first counts.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.context import read_table

APART = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"  # what separates words; all but ASCII letters and digits is part of one
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++"
#: Phrases that are counted word by word, and what each is labelled.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
PHRASE = f"(?i)(?<![^{APART[1:]})(?:{'|'.join(x.replace(' ', APART + '++') for x in PHRASES)})(?![^{APART[1:]})"

#: Marks of comments around a line, which would part the words of a notice in source code.
MARKS = r"(?m)^[ \t]*+(?:/\*++|\*++/?|//++|#++|;++|%++|--++|<!--|(?:dnl|rem|REM)\b)|(?<![ \t])[ \t]*+(?:\*++/?|-->|##++)[ \t]*+$"
#: Where texts are cut: at empty lines and after sentences. A single line break may lie within a notice, and so may
#: the stops of "v. 2.0" and of "published by the Free Software Foundation; either version 2".
SENTENCE = r"\n\s*\n|(?<=[.;!?])(?<!\b[vV]\.|\b[vV]er\.|[fF]oundation;)\s"

#: Licenses with versions: label, keyword, how notices write the name, identifier, versions.
VERSIONED = [
    ("agpl", "affero", r"(?:gnu )?affero general public licen[cs]e", "agpl", "1.0 3.0"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public licen[cs]e", "lgpl", "2.1 3.0"),
    ("lgpl", "library", r"(?:gnu )?library general public licen[cs]e", "lgpl", "2.0"),
    ("gpl", "general public", r"(?:gnu )?general public licen[cs]e", "gpl", "1.0 2.0 3.0"),
    ("gfdl", "documentation", r"(?:gnu )?free documentation licen[cs]e", "gfdl", "1.1 1.2 1.3"),
    ("apache", "apache", r"apache(?: software)? licen[cs]e", "apache", "1.0 1.1 2.0"),
    ("mpl", "mozilla", r"mozilla public licen[cs]e", "mpl", "1.0 1.1 2.0"),
    ("epl", "eclipse", r"eclipse public licen[cs]e", "epl", "1.0 2.0"),
    ("eupl", "european", r"european union public licen[cs]e", "eupl", "1.0 1.1 1.2"),
    ("cddl", "distribution", r"common development and distribution licen[cs]e", "cddl", "1.0 1.1"),
    ("cpl", "common public", r"common public licen[cs]e", "cpl", "1.0"),
    ("ipl", "ibm", r"ibm public licen[cs]e", "ipl", "1.0"),
    ("afl", "academic", r"academic free licen[cs]e", "afl", "1.1 1.2 2.0 2.1 3.0"),
    ("osl", "open software", r"open software licen[cs]e", "osl", "1.0 1.1 2.0 2.1 3.0"),
    ("artistic", "artistic", r"artistic licen[cs]e", "artistic", "1.0 2.0"),
    ("lppl", "latex", r"latex project public licen[cs]e", "lppl", "1.0 1.1 1.2 1.3"),
    ("ofl", "open font", r"(?:sil )?open font licen[cs]e", "ofl", "1.0 1.1"),
    ("php", "php", r"php licen[cs]e", "php", "3.0 3.01"),
    ("psf", "python", r"python(?: software foundation)? licen[cs]e", "python", "2.0"),
    ("zpl", "zope", r"zope public licen[cs]e", "zpl", "1.1 2.0 2.1"),
    ("ms-pl", "microsoft", r"microsoft public licen[cs]e", "ms-pl", "1.0"),
    ("cecill", "cecill", r"cecill(?: free software)? licen[cs]e", "cecill", "1.0 1.1 2.0 2.1"),
    ("odbl", "database", r"open (?:data commons open )?database licen[cs]e", "odbl", "1.0"),
    ("ogl", "government", r"open government licen[cs]e", "ogl-uk", "1.0 2.0 3.0"),
    ("rpl", "reciprocal", r"reciprocal public licen[cs]e", "rpl", "1.1 1.5"),
    ("sspl", "server side", r"server side public licen[cs]e", "sspl", "1.0"),
    ("busl", "business", r"business source licen[cs]e", "busl", "1.1"),
    ("apsl", "apple", r"apple public source licen[cs]e", "apsl", "1.0 1.1 1.2 2.0"),
    ("qpl", "q public", r"q public licen[cs]e", "qpl", "1.0"),
    ("w3c", "w3c", r"w3c software(?: notice and)? licen[cs]e", "w3c", "1.0 2.0"),
]
#: Creative Commons conditions as identifiers write them, and as notices spell them out.
COMMONS = {
    "by-nc-nd": "attribution[ -]non-?commercial[ -]no-?deriv(?:ative)?s?",
    "by-nc-sa": "attribution[ -]non-?commercial[ -]share-?alike",
    "by-nc": "attribution[ -]non-?commercial",
    "by-nd": "attribution[ -]no-?deriv(?:ative)?s?",
    "by-sa": "attribution[ -]share-?alike",
    "by": "attribution",
}
#: Licenses and statements without versions: label, keyword, pattern, certainty.
PLAIN = [
    ("cc0", "cc0", r"\bcc0\b", 1.0),
    ("cc0", "commons zero", r"creative commons zero", 1.0),
    ("bsd-2-clause", "bsd", r"\b(?:bsd[ -]2[ -]clause|2[ -]clause bsd|simplified bsd)\b", 1.0),
    ("bsd-3-clause", "bsd", r"\b(?:bsd[ -]3[ -]clause|3[ -]clause bsd|(?:new|modified|revised) bsd)\b", 1.0),
    ("bsd-4-clause", "bsd", r"\b(?:bsd[ -]4[ -]clause|4[ -]clause bsd|original bsd)\b", 1.0),
    ("0bsd", "bsd", r"\b(?:0bsd|zero[ -]clause bsd)\b", 1.0),
    ("bsd", "bsd", r"\bbsd(?:[ -]style)? licen[cs]e", 0.8),
    ("mit", "mit", r"\bmit(?:[ -]style)? licen[cs]e", 0.9),
    ("mit", "expat", r"\bexpat(?:[ -]style)? licen[cs]e", 0.9),
    ("mit-0", "mit", r"\bmit[ -](?:0\b|no attribution)", 1.0),
    ("isc", "isc", r"\bisc licen[cs]e", 1.0),
    ("x11", "x11", r"\bx11 licen[cs]e", 1.0),
    ("zlib", "zlib", r"\bzlib(?:/libpng)? licen[cs]e", 1.0),
    ("boost", "boost", r"\bboost software licen[cs]e", 1.0),
    ("unlicense", "unlicense", r"\bunlicense\b", 1.0),
    ("wtfpl", "wtfpl", r"\bwtfpl\b", 1.0),
    ("beerware", "beer", r"\bbeer-?ware licen[cs]e", 1.0),
    ("ncsa", "ncsa", r"\bncsa(?: open source)? licen[cs]e", 1.0),
    ("postgresql", "postgresql", r"\bpostgresql licen[cs]e", 1.0),
    ("ruby", "ruby", r"\bruby licen[cs]e", 0.9),
    ("perl", "perl", r"\bsame terms as perl", 0.9),
    ("openssl", "openssl", r"\bopenssl licen[cs]e", 1.0),
    ("unicode", "unicode", r"\bunicode licen[cs]e", 1.0),
    ("commons-clause", "commons clause", r"\bcommons clause\b", 1.0),
    ("elastic", "elastic", r"\belastic licen[cs]e", 1.0),
    ("public-domain", "public domain", r"\b(?:released|placed|dedicated|is) (?:in|into|to) the public domain", 0.9),
    ("mit", "free of charge", r"permission is hereby granted, free of charge, to any person obtaining a copy", 0.9),
    ("isc", "with or without fee", r"permission to use, copy, modify,? and/?(?:or)? distribute this software for any purpose with or without fee", 0.9),
    ("bsd", "source and binary", r"redistribution and use in source and binary forms", 0.8),
    ("bsd-3-clause", "endorse or promote", r"\bnames? of .{1,200}?\bmay(?: not)? be used to endorse or promote products derived from this software", 0.9),
    ("bsd-4-clause", "advertising materials", r"all advertising materials mentioning features or use of this software", 1.0),
    ("zlib", "altered source versions", r"altered source versions must be plainly marked as such", 1.0),
    ("unlicense", "unencumbered", r"free and unencumbered software released into the public domain", 1.0),
    ("boost", "bsl-1", r"\bbsl-1\.0", 1.0),
    ("wtfpl", "what the fuck", r"do what the fuck you want to public licen[cs]e", 1.0),
    ("beerware", "buy me a beer", r"you can buy me a beer in return", 1.0),
    ("cc0", "waived all copyright", r"waived all copyright and related or neighbou?ring rights", 1.0),
    ("json", "not evil", r"shall be used for good, not evil", 1.0),
    ("mit", "spdx", r"spdx-license-identifier: (?:\(?[\w.-]+ (?:or|and) )?mit\b(?!-)", 1.0),
    ("isc", "spdx", r"spdx-license-identifier: isc\b", 1.0),
    ("zlib", "spdx", r"spdx-license-identifier: zlib\b", 1.0),
    ("postgresql", "spdx", r"spdx-license-identifier: postgresql\b", 1.0),
    ("apache", "asf", r"licensed to the apache software foundation \(asf\)", 0.9),
    ("blue-oak", "blue oak", r"\bblue oak model licen[cs]e", 1.0),
    ("upl", "universal permissive", r"\buniversal permissive licen[cs]e", 1.0),
    ("mulan", "mulan", r"\bmulan (?:permissive software|public|ps|pub) ?licen[cs]e", 1.0),
    ("edl", "eclipse distribution", r"\beclipse distribution licen[cs]e", 1.0),
    ("curl", "curl", r"\bcurl licen[cs]e", 1.0),
    ("libpng", "png reference", r"\bpng reference library licen[cs]e", 1.0),
    ("imagemagick", "imagemagick", r"\bimagemagick licen[cs]e", 1.0),
    ("freetype", "freetype", r"\bfreetype(?: project)? licen[cs]e", 1.0),
    ("icu", "icu", r"\bicu licen[cs]e", 1.0),
    ("vim", "vim", r"\bvim licen[cs]e", 1.0),
    ("sleepycat", "sleepycat", r"\bsleepycat licen[cs]e", 1.0),
    ("tcl", "tcl", r"\btcl(?:/tk)? licen[cs]e", 1.0),
    ("hippocratic", "hippocratic", r"\bhippocratic licen[cs]e", 1.0),
    ("polyform", "polyform", r"\bpolyform (?:noncommercial|small business|shield|strict|internal use|perimeter|free trial) licen[cs]e", 1.0),
    ("openrail", "rail", r"\b(?:creativeml )?(?:open ?rail(?:-?m|\+\+)?|responsible ai) licen[cs]e", 1.0),
    ("free-art", "free art", r"\bfree art licen[cs]e", 1.0),
    ("ubuntu-font", "ubuntu font", r"\bubuntu font licen[cs]e", 1.0),
    ("bitstream-vera", "bitstream vera", r"\bbitstream vera fonts? (?:copyright|licen[cs]e)", 0.9),
    ("odc-by", "data commons", r"\bopen data commons attribution licen[cs]e", 1.0),
    ("pddl", "dedication", r"\bpublic domain dedication and licen[cs]e", 1.0),
    ("cdla-permissive", "data license agreement", r"\bcommunity data license agreement[ -]{1,3}permissive", 1.0),
    ("cdla-sharing", "data license agreement", r"\bcommunity data license agreement[ -]{1,3}sharing", 1.0),
    ("crown-copyright", "crown copyright", r"\bcrown copyright\b", 0.6),
    ("proprietary", "trade secret", r"\b(?:contains|constitutes?) .{0,60}?trade secrets?\b", 0.5),
    ("proprietary", "end user", r"\bend[ -]user licen[cs]e agreement", 0.6),
    ("copyleft", "copyleft", r"\bcopyleft\b", 0.4),
    ("proprietary", "all rights reserved", r"\ball rights reserved\b", 0.5),
    ("proprietary", "prior written", r"without (?:the )?(?:express(?:ed)? )?prior written (?:permission|consent)", 0.5),
    ("proprietary", "proprietary", r"\bproprietary (?:and confidential|licen[cs]e)", 0.7),
    ("commercial", "commercial licen", r"\bcommercial licen[cs]e", 0.6),
    ("non-commercial", "commercial use", r"\bnon-?commercial use only", 0.6),
]


def rules() -> list[dict]:
    """All rules, the most exact first."""
    out = []
    for label, keyword, name, identifier, versions in VERSIONED:
        for version in versions.split():
            number = version.removesuffix(".0") + "(?:[.]0)?" if version.endswith(".0") else version.replace(".", "[.]")
            after = rf"[,()\s]{{0,3}}(?:\(?\w{{2,8}}\)?[,\s]{{1,2}})?(?:version|ver|v)?[.\s]{{0,2}}{number}"
            published = rf",? as published by the free software foundation[;,:]? (?:either )?version {number}"
            out.append((f"{label}-{version}", keyword, rf"\b(?:version {number} of the {name}|{name}(?:{after}|{published}))(?![.]?\d)", 1.0))
            out.append((f"{label}-{version}", identifier, rf"\b{identifier}[- ]?v?{number}(?:-only|-or-later|\+)?(?![.]?\d)", 1.0))
    for (code, words), version in itertools.product(COMMONS.items(), ("1.0", "2.0", "2.5", "3.0", "4.0")):
        number = version.replace(".", "[.]")
        out.append((f"cc-{code}-{version}", "cc", rf"\bcc[ -]{code.replace('-', '[ -]')}[ -]{number}", 1.0))
        out.append((f"cc-{code}-{version}", "creativecommons", rf"\bcreativecommons\.org/licenses/{code}/{number}", 1.0))
        out.append((f"cc-{code}-{version}", "attribution", rf"\b(?:creative commons )?{words}[ ,(]{{1,2}}(?:version )?{number}", 1.0))
    out += PLAIN
    out += [(f"cc-{code}", "cc", rf"\bcc[ -]{code.replace('-', '[ -]')}\b", 0.8) for code in COMMONS]
    out += [(f"cc-{code}", "attribution", rf"\bcreative commons {words}", 0.8) for code, words in COMMONS.items()]
    out += [(label, keyword, rf"\b{name}", 0.8) for label, keyword, name, *_ in VERSIONED]
    return [{"rank": k, "label": label, "keyword": keyword, "pattern": "(?i)" + pattern, "certainty": certainty} for k, (label, keyword, pattern, certainty) in enumerate(out)]


def _by_first_letter(words: Iterable[str]) -> str:
    """A pattern for any of the words that tries only those with the right first letter, which is much faster."""
    ordered = itertools.groupby(sorted(set(words)), lambda x: x[0])
    return "(?:" + "|".join(f"{first}(?:{'|'.join(x[1:] for x in group)})" for first, group in ordered) + ")"


def _hint() -> str:
    """What every match of a rule or phrase has: the word license, an identifier with a number, or the rule's own keyword."""
    between = r"[\s#*/;%-]+"  # marks of comments may stand there as well
    own = [(pattern.startswith(rf"\b{keyword}"), keyword.replace(" ", between)) for _, keyword, pattern, _ in PLAIN if not pattern.endswith("licen[cs]e")]
    identifiers = _by_first_letter(identifier for _, _, _, identifier, _ in VERSIONED) + r"[-\s]?v?\d"
    anywhere = _by_first_letter(["licen[cs]e", "cc" + APART, "attribution", *(x for at_start, x in own if not at_start)])
    return rf"(?i){anywhere}|\b(?:{identifiers}|{_by_first_letter(x for at_start, x in own if at_start)})"


HINT = _hint()


def _detections(sentence: Column) -> Column:
    """All matches of all rules in a sentence, from left to right, the longest and then the first rule's first."""
    table = F.from_json(F.lit(json.dumps(rules())), "array<struct<rank: int, label: string, keyword: string, pattern: string, certainty: double>>")
    lowered = F.lower(sentence)
    tried = F.filter(table, lambda rule: F.contains(lowered, rule["keyword"]) & F.regexp_like(sentence, rule["pattern"]))

    def places(rule: Column) -> Column:
        sizes = F.zip_with(F.regexp_extract_all(sentence, rule["pattern"], F.lit(0)), F.split(sentence, rule["pattern"], -1), lambda own, before: F.struct(F.length(before).alias("before"), F.length(own).alias("own")))
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin: int, size: int>>").alias("places"))

        def following(so_far: Column, x: Column) -> Column:
            begin = so_far["at"] + x["before"]
            return F.struct((begin + x["own"]).alias("at"), F.concat(so_far["places"], F.array(F.struct(begin.alias("begin"), x["own"].alias("size")))).alias("places"))

        found = F.aggregate(F.filter(sizes, lambda x: x["own"].isNotNull()), start, following, lambda x: x["places"])
        return F.transform(found, lambda x: F.struct(x["begin"].alias("begin"), (-x["size"]).alias("minus_size"), rule["rank"].alias("rank"), rule["label"].alias("label"), rule["certainty"].alias("certainty")))

    return F.array_sort(F.flatten(F.transform(tried, places)))


def _undisputed(found: Column) -> Column:
    """Labels and certainties of the detections that don't lie within another; of those on the same characters the first rule's."""
    start = F.struct(F.lit(0).alias("reach"), F.array().cast("array<struct<label: string, certainty: double>>").alias("kept"))

    def following(so_far: Column, x: Column) -> Column:
        end = x["begin"] - x["minus_size"]
        kept = F.array_union(so_far["kept"], F.array(F.struct(x["label"].alias("label"), x["certainty"].alias("certainty"))))
        return F.when(end > so_far["reach"], F.struct(end.alias("reach"), kept.alias("kept"))).otherwise(so_far)

    return F.aggregate(found, start, following, lambda x: x["kept"])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_base, first_word, last_word, base_labels, labels and score of each row's whole text.

    n_base counts the places of PHRASES; first_word and last_word are the word indices of the first and last of
    them, null if there are none. `labels` adds what the rules find; `score` is the certainty of the surest
    finding, 1 for a phrase, 0 for nothing. A null text counts as empty; other columns are ignored.
    """
    words = lambda text: F.regexp_count(text, F.lit(WORD))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("hint", F.col("text").rlike(HINT))
    empty = F.array().cast("array<string>")
    rows = rows.select("doc_id", words("text").cast("long").alias("n_words"), "text", "hint", F.when(F.col("hint"), F.regexp_extract_all("text", F.lit(PHRASE), F.lit(0))).otherwise(empty).alias("phrases"))
    pieces = F.when(F.size("phrases") > 0, F.split("text", PHRASE, -1))
    sentences = F.when(F.col("hint"), F.transform(F.filter(F.split(F.regexp_replace("text", MARKS, ""), SENTENCE, -1), lambda x: x.rlike(HINT)), lambda x: F.regexp_replace(x, r"\s+", " "))).otherwise(empty)
    rows = rows.select("doc_id", "n_words", "phrases", pieces.alias("pieces"), F.array_distinct(sentences).alias("sentences"))
    found = F.flatten(F.transform("sentences", lambda x: _undisputed(_detections(x))))
    plain = F.transform("phrases", lambda x: F.regexp_replace(F.lower(x), APART + "+", " "))
    label = F.create_map(*(F.lit(x) for pair in PHRASES.items() for x in pair))
    rows = rows.select("*", found.alias("found"), F.array_sort(F.array_distinct(F.transform(plain, lambda x: label[x]))).alias("base"))
    surest = F.coalesce(F.array_max(F.transform("found", lambda x: x["certainty"])), F.lit(0.0))
    return rows.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        words(F.element_at("pieces", 1)).cast("long").alias("first_word"),
        (F.col("n_words") - words(F.element_at("pieces", -1)) - words(F.try_element_at("phrases", F.lit(-1)))).cast("long").alias("last_word"),
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.transform("found", lambda x: x["label"]))), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(surest).alias("score"),
    )


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """License phrases and notices in all documents of a folder."""
    return scan_licenses(read_table(spark, tables, "documents"))
