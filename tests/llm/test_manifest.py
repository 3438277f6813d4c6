"""The manifest against a plain recursive statement of the trees."""

import hashlib

import pytest
from pyspark.sql import functions as F

from mintscope.llm.manifest import folded, leaf_hash, merkle_manifest

COLUMNS = ("doc_id", "lang", "text")


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row):
    return _sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _tree(nodes, fanout):
    """Root, and each node's siblings level by level."""
    paths, proofs = {i: i for i in range(len(nodes))}, {i: [] for i in range(len(nodes))}
    while len(nodes) > 1:
        for leaf, at in paths.items():
            run = at // fanout * fanout
            proofs[leaf].append(("".join(nodes[run:at]), "".join(nodes[at + 1 : run + fanout])))
            paths[leaf] = at // fanout
        nodes = [_sha("".join(nodes[k : k + fanout])) for k in range(0, len(nodes), fanout)]
    return nodes[0], proofs


def _expected(rows, fanout):
    low = lambda v: (v is not None, v if not isinstance(v, str) else v.encode())
    langs = sorted({r[1] for r in rows}, key=low)
    found, roots = [], []
    for lang in langs:
        own = sorted((r for r in rows if r[1] == lang), key=lambda r: (*low(r[0]), _leaf(r)) if r[0] is not None else (False, 0, _leaf(r)))
        root, proofs = _tree([_leaf(r) for r in own], fanout)
        roots.append(root)
        found.append([(r[0], _leaf(r), proofs[i]) for i, r in enumerate(own)])
    top, above = _tree(roots, fanout)
    return sorted(
        (str(doc), leaf, roots[k], top, proof + above[k]) for k, own in enumerate(found) for doc, leaf, proof in own
    )


@pytest.mark.parametrize("fanout,block,sizes", [(2, 4, (1, 2, 5, 23, 4)), (3, 3, (1, 10, 28)), (2, 4096, (7,)), (2, 1, (6, 3))])
def test_every_proof(spark, fanout, block, sizes):
    langs = [None, "en", "é", "zz", "a"]
    rows = [(k * 37 % 101, langs[n], f"text {k} ü") for n, size in enumerate(sizes) for k in range(size)]
    rows += [(None, "en", None), (5, "en", "same"), (5, "en", "same")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, lang string, text string, size int, tree string")
    found = merkle_manifest(docs.repartition(3), leaf_hash(*map(F.col, COLUMNS)), fanout=fanout, block=block)
    found = found.withColumn("again", folded(F.col("present"), F.col("proof"))).collect()
    assert {r.again for r in found} == {r.root for r in found}
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, [tuple(p) for p in r.proof]) for r in found) == _expected(rows, fanout)


def test_a_changed_document_is_found(spark, odd_docs):
    docs = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    now = F.when(F.col("doc_id") == 3, F.lit("changed")).otherwise(F.col("text"))
    found = merkle_manifest(docs, leaf_hash(F.col("doc_id"), F.col("text")), leaf_hash(F.col("doc_id"), now))
    wrong = found.filter(folded(F.col("present"), F.col("proof")) != F.col("root"))
    assert [r.doc_id for r in wrong.collect()] == [3]


def test_no_documents(spark, no_docs):
    docs = no_docs.withColumn("lang", F.lit("en"))
    assert merkle_manifest(docs, leaf_hash(F.col("text"))).count() == 0
