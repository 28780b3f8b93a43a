"""The manifest against trees built in plain Python, over made-up documents."""

from hashlib import sha256

import numpy as np
import pytest

from shoplake.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string"


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    texts = [None if x is None else str(x) for x in row[:5]]
    return digest("-" if x is None else f"{len(x.encode())}:{x}" for x in texts)


def tree(nodes):
    """The root, and for each leaf its siblings level by level."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for own, k in zip(siblings, at, strict=True):
            own.extend(x for j, x in enumerate(nodes) if j // 3 == k // 3 and j != k)
        nodes, at = [digest(nodes[k : k + 3]) for k in range(0, len(nodes), 3)], [k // 3 for k in at]
    return nodes[0], siblings


def expected(rows):
    sources = sorted({x[1] for x in rows}, key=lambda x: (x is not None, (x or "").encode()))
    own = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for s in sources}
    trees = {s: tree([leaf(r) for r in own[s]]) for s in sources}
    root, upper = tree([trees[s][0] for s in sources])
    return root, {(r[0], leaf(r)): (trees[s][0], digest(trees[s][1][k] + upper[i])) for i, s in enumerate(sources) for k, r in enumerate(own[s])}


def made_up():
    rows = [(k, f"src{k % 7 if k % 3 else 0}", "en", k, f"text {k}\nline", "mine") for k in range(2200)]  # one source of several layers
    rows += [(5000 + k, f"s{k:03}", None, None, None, None) for k in range(300)]  # more sources than a block holds
    return rows + [(None, None, None, None, "", "x"), (9001, None, "é", 1, "ünï\n", "x"), (9002, "", "", 0, "a", "x"), (9002, "", "", 0, "b", "x")]


def test_roots_and_proofs_equal_those_of_plain_trees(spark):
    rows = made_up()
    docs = spark.createDataFrame(rows, SCHEMA)
    root, proofs = expected(rows)
    copy = [(*r[:4], r[4].replace("\n", "") if r[4] and r[0] is not None and r[0] % 2 else r[4], r[5]) for r in rows if r[0] != 4]  # made-up damage, and a lost row
    changed = {r[0] for r, c in zip([r for r in rows if r[0] != 4], copy, strict=True) if r != c}
    got = manifest.check_copy(manifest.write_manifest(docs), spark.createDataFrame(copy, SCHEMA)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.root == root and (r.subroot, r.proof_sha256) == proofs[r.doc_id, r.leaf]
        assert r.verified == (r.doc_id not in changed and r.doc_id != 4) == (r.folded_root == root)
        assert (r.folded_root is None) == (r.doc_id == 4)


@pytest.mark.parametrize("n", [1, 2, 3, 4])
def test_few_rows(spark, n):
    rows = made_up()[:n]
    got = manifest.write_manifest(spark.createDataFrame(rows, SCHEMA))
    assert got.root == expected(rows)[0]


def test_no_rows(spark, no_documents):
    made = manifest.write_manifest(no_documents)
    assert made.root is None and manifest.check_copy(made, no_documents).collect() == []


def test_each_node_has_its_own_place():
    for levels in range(1, 8):
        found = np.concatenate([manifest.place(levels, depth, np.arange(3**depth)) for depth in range(levels)])
        assert sorted(found.tolist()) == list(range(manifest.n_nodes(levels)))
    assert manifest.place(4, 1, np.arange(3)).tolist() == [1, 2, 3]  # the upper half, then its lower trees one by one
    assert manifest.place(4, 2, np.arange(3)).tolist() == [4, 8, 12]
