"""Benchmark passages, quality counts, license notices and toxicity, against plain versions and held-out labels."""

import re
import textwrap
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoplake.llm import contamination, licenses, quality, toxicity

LOWER = {k: k + 32 for k in range(65, 91)}
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def passages(docs, items, window=13):
    """For each document its words, those in windows, and the items of these."""
    known = defaultdict(set)
    for name, text in items:
        own = words(text)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            known[tuple(own[i : i + size])].add("" if name is None else str(name))
    found = []
    for k, text in docs:
        own = words(text)
        hit, names = np.zeros(len(own), bool), set()
        for size in {len(x) for x in known}:
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in known:
                    hit[i : i + size] = True
                    names |= known[tuple(own[i : i + size])]
        found.append((k, len(own), int(hit.sum()), sorted(names)))
    return sorted(found, key=str)


@pytest.mark.parametrize("block_bytes", [1 << 24, 300])
def test_benchmark_passages(spark, block_bytes):
    # Made-up items, with short, repeated, null and empty ones, and documents that hold parts of them.
    long = " ".join(f"w{k % 17}{'abc'[k % 3]}" for k in range(60))
    items = [(1, long), (2, "Only Three words"), (3, "single"), (4, None), (5, ""), (None, "no name here at all"), (2, "another text of that id"), (6, long[:90])]
    cut = long.split()
    texts = [long, " ".join(cut[5:18]), " ".join(cut[5:17]), "x ONLY; three\nwords y single", "single " * 50, None, "", "only three", "no name here at all", " ".join(cut[::-1])]
    docs = list(enumerate(texts)) + [(3, texts[3]), (None, texts[0])]
    found = contamination.find_benchmark(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes)
    got = sorted(((r.doc_id, r.found.n_words, r.found.n_hit, sorted(r.found["items"])) for r in found.collect()), key=str)
    assert got == passages(docs, items)
    for r in found.collect():
        assert sum(x["last"] - x["first"] + 1 for x in r.found.spans) == r.found.n_hit


def test_no_benchmark_and_no_documents(spark, odd_documents, no_documents):
    none = spark.createDataFrame([], "item_id long, text string")
    found = contamination.find_benchmark(odd_documents, none)
    assert found.count() == odd_documents.count() and found.where("found.n_hit > 0").isEmpty()
    assert contamination.find_benchmark(no_documents, none).count() == 0


def test_text_counts(spark, odd_documents, data_dir):
    docs = odd_documents.select("doc_id", "text", "lang", "source").union(spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text", "lang", "source"))
    expected = []
    for r in docs.collect():
        text = r.text or ""
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(own[i : i + 8]) for i in range(len(own) - 7)]
        count, repeat = Counter(windows), np.zeros(len(own), bool)
        for i, x in enumerate(windows):
            if count[x] > 1:
                repeat[i : i + 8] = True
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected.append((r.doc_id, len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), int(repeat.sum())))
    got = quality.text_counts(docs).select("doc_id", *quality.COUNTS[:5]).collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_outliers_are_junk(spark, data_dir, no_documents):
    base = f"{data_dir}/sf0.01"
    rated = quality.document_quality(spark, base).join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").where("not base_failed").toPandas()
    assert rated[rated.quality == 1].kept.mean() > 0.98 and rated[rated.quality == 0].kept.mean() < 0.2
    assert quality.outliers(quality.text_counts(no_documents)).count() == 0


def _statistics(spark, groups, seed=1):
    """Made-up rows of normal statistics: for each kind a number of documents and their centre."""
    draw = np.random.default_rng(seed)
    rows = [(kind, *(float(x) for x in draw.normal(centre, 1.0, len(quality.NAMES)))) for kind, count, centre in groups for _ in range(count)]
    return spark.createDataFrame(rows, "kind string, " + ", ".join(f"{x} double" for x in quality.NAMES))


def test_norms_aside_from_junk(spark):
    # A fifth of the documents lie together, far from the rest; they must not draw the norm towards them.
    norm = quality.norms(_statistics(spark, [("en\0web", 4000, 0.0), ("en\0web", 1000, 8.0)])).collect()
    assert len(norm) == 1 and np.abs(norm[0].centre).max() < 0.2
    factor = np.reshape(norm[0].factor, (len(quality.NAMES), -1))
    assert ((factor @ (np.full(len(quality.NAMES), 8.0) - norm[0].centre)) ** 2).sum() > quality.CUTOFF
    assert ((factor @ np.full(len(quality.NAMES), 2.0)) ** 2).sum() < quality.CUTOFF


def test_norms_of_growing_sources(spark):
    # One more document changes little at any size; a small source leans on its language.
    sizes = [1, 20, 199, 200, 201, 2000]
    groups = [("en\0large", 20_000, 0.0), *((f"en\0{n}", n, 3.0) for n in sizes)]
    centre = {r.kind.split("\0")[1]: np.mean(r.centre) for r in quality.norms(_statistics(spark, groups)).collect()}
    assert set(centre) == {"large", *map(str, sizes)}
    assert centre["1"] < 0.3 < centre["199"] < centre["2000"] and abs(centre["2000"] - 3) < 0.5
    assert max(abs(centre["199"] - centre["200"]), abs(centre["200"] - centre["201"])) < 0.15


def test_license_notices(spark):
    # Made-up notices: text, n_base, first_word, last_word, base_labels, labels.
    cases = [
        ("Under the MIT License MIT-license. mit\nLICENSE", 3, 2, 6, "mit", "mit"),
        ("GNU Lesser General Public License v2.1 or later", 0, None, None, "", "lgpl-2.1"),
        ("CC BY-SA 4.0 and Creative Commons Attribution-NonCommercial 3.0", 1, 0, 0, "cc-by", "cc-by,cc-by-nc-3.0,cc-by-sa-4.0"),
        ("Licensed under the Apache License, Version 2.0.", 1, 3, 3, "apache", "apache,apache-2.0"),
        ("licensed under the GNU General Public License, version 3.", 1, 3, 3, "gpl", "gpl,gpl-3.0"),
        ("gnu general public license mit license cc by apache license", 4, 0, 8, "apache,cc-by,gpl,mit", "apache,cc-by,gpl,mit"),
        ("Cc\x7fbY", 1, 0, 0, "cc-by", "cc-by"),
        ("xmit license, cc byte", 0, None, None, "", ""),
        ("All the licensed plumbers of the town", 0, None, None, "", ""),
        (None, 0, None, None, "", ""),
        ("", 0, None, None, "", ""),
    ]
    docs = spark.createDataFrame([(k, x[0]) for k, x in enumerate(cases)], "doc_id long, text string")
    for r in licenses.scan_licenses(docs).collect():
        assert (r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) == cases[r.doc_id][1:], cases[r.doc_id]
        assert r.n_words == len(words(cases[r.doc_id][0])) and 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)
    assert len(licenses.rules()) > 200


def found_labels(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {texts[r.doc_id]: set(r.labels.split(",")) for r in licenses.scan_licenses(docs).collect()}


def test_each_license_rule_finds_its_notice(spark):
    # Made-up notices, each with nothing else in it that hints at a license.
    cases = {
        "CC0": "cc0", "Creative Commons Zero": "cc0", "BSD-2-Clause": "bsd-2-clause", "BSD-3-Clause": "bsd-3-clause", "original BSD": "bsd-4-clause", "0BSD": "0bsd",
        "BSD-style license": "bsd", "Expat license": "mit", "MIT-0": "mit-0", "MIT No Attribution": "mit-0", "ISC license": "isc", "X11 license": "x11", "zlib/libpng license": "zlib",
        "Boost Software License": "boost", "the Unlicense": "unlicense", "WTFPL": "wtfpl", "Beerware license": "beerware", "NCSA license": "ncsa", "PostgreSQL licence": "postgresql",
        "Ruby license": "ruby", "under the same terms as Perl": "perl", "OpenSSL license": "openssl", "Unicode license": "unicode", "Commons Clause": "commons-clause", "Elastic License": "elastic",
        "placed in the public domain": "public-domain", "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee": "isc", "Redistribution and use in source and binary forms": "bsd", "copyleft": "copyleft",
        "All rights reserved": "proprietary", "not without prior written consent": "proprietary", "Proprietary and confidential": "proprietary", "commercial licence": "commercial",
        "Non-commercial use only": "non-commercial", "Creative Commons Attribution": "cc-by",
    }
    for label, _, _, identifier, versions in licenses.VERSIONED:
        cases |= {f"Released under {identifier.upper()}-{version}": f"{label}-{version}" for version in versions.split()}
    for code, name in {"by": "Attribution", "by-sa": "Attribution-ShareAlike", "by-nc": "Attribution-NonCommercial", "by-nd": "Attribution-NoDerivs", "by-nc-sa": "Attribution-NonCommercial-ShareAlike", "by-nc-nd": "Attribution-NonCommercial-NoDerivs"}.items():
        cases |= {f"{name} 4.0": f"cc-{code}-4.0", f"CC-{code.upper()}-3.0": f"cc-{code}-3.0", f"CC {code.upper()}": f"cc-{code}"}
    found = found_labels(spark, list(cases))
    assert {text: found[text] for text, label in cases.items() if label not in found[text]} == {}


def test_wrapped_license_notices(spark):
    # Made-up texts with notices that go on in the next line; an empty line ends one.
    cases = {
        "subject to the terms of the Mozilla Public\nLicense, version 2.0": {"mpl-2.0"},
        "Permission to use, copy, modify, and/or distribute this software for any\r\n   purpose with or without fee is hereby granted": {"isc"},
        "This work is in the public\n\tdomain, it is placed in the public\ndomain": {"public-domain"},
        "the Mozilla Public\n \nLicense, version 2.0": {""},
    }
    assert found_labels(spark, list(cases)) == cases


def test_headers_of_source_files(spark):
    # The sentences with which source files usually name their license, and the label that each must get.
    published = "you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version."
    headers = {
        "This program is free software; " + published.format("General", ";", "2"): "gpl-2.0",
        "This program is free software: " + published.format("General", ",", "3"): "gpl-3.0",
        "This library is free software; " + published.format("Lesser General", ";", "2.1"): "lgpl-2.1",
        "This program is free software: " + published.format("Affero General", ",", "3"): "agpl-3.0",
        "This file is distributed under the terms of version 2 of the GNU General Public License.": "gpl-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.': "apache-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one elsewhere.": "mpl-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0 which is available elsewhere.": "epl-2.0",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.": "isc",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific permission.": "bsd-3-clause",
        "Distributed under the Boost Software License, Version 1.0.": "boost",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "cc-by-sa-4.0",
        "See https://creativecommons.org/licenses/by-nc/4.0/ for the terms.": "cc-by-nc-4.0",
    }
    cases = {}
    for text, label in headers.items():
        for width in (30, 72):
            lines = textwrap.wrap(text, width, break_long_words=False, break_on_hyphens=False)
            cases["\n".join(lines)] = cases["\r\n".join(f"# {x}" for x in lines)] = label
            cases["/*\n * " + "\n * ".join(lines) + "\n */"] = cases["\n".join(f"    // {x}" for x in lines)] = label
            cases["/*" + "*" * width + "\n" + "\n".join(f" * {x:{width}} *" for x in lines) + "\n*****/"] = label
    found = found_labels(spark, list(cases))
    assert {text: found[text] for text, label in cases.items() if label not in found[text]} == {}


def test_later_matches_of_a_license_rule(spark):
    # Made-up sentences in which a rule first matches within a longer notice, and later on its own.
    cases = {
        "GNU Lesser General Public License version 3 and the GNU General Public License version 3": {"gpl", "gpl-3.0", "lgpl-3.0"},
        "CC BY-SA 4.0, CC BY-SA 4.0 and BSD license or CC BY-SA": {"bsd", "cc-by", "cc-by-sa", "cc-by-sa-4.0"},
        "the Lesser General Public License version 3, " * 2000: {"lgpl-3.0"},
    }
    assert found_labels(spark, list(cases)) == cases


def test_license_scan_stays_in_the_jvm(spark, data_dir):
    plan = licenses.license_notices(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)


def test_toxicity_on_unseen_spellings(spark, odd_documents, no_documents):
    # Made-up insults; the held-out texts spell them in ways that no training text has.
    draw = np.random.default_rng(4)
    plain = ["".join(draw.choice(list("aeioumnrst"), draw.integers(2, 8))) for _ in range(300)]
    text = lambda extra: " ".join(draw.permutation([*draw.choice(plain, 60), *extra]))
    rows = [(k, text(["blorkface"] * 2 if k % 3 == 0 else [])) for k in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k, _ in rows], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    unseen = [(k, text(["blorkfaces", "blorkfaced"] if k % 2 else [])) for k in range(200)]
    scored = toxicity.with_toxicity(spark.createDataFrame(unseen, "doc_id long, text string"), model).collect()
    assert np.mean([(r.toxicity >= toxicity.THRESHOLD) == r.doc_id % 2 for r in scored]) > 0.95
    odd = toxicity.with_toxicity(odd_documents, model, "found")
    assert odd.columns == [*odd_documents.drop("found").columns, "found"] and odd.where("found between 0 and 1").count() == odd_documents.count()
    assert toxicity.with_toxicity(no_documents, toxicity.fit(no_documents, labels)).count() == 0
