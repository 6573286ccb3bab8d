"""The manifest against a plain version that builds every tree node by node."""

import hashlib

import pytest
from pyspark.sql import functions as F

from ordercraft.llm import merkle_manifest as M

SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string, path string, tree string, digest string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def plain_tree(leaves):
    """The root, and per leaf its path."""
    paths, nodes = [""] * len(leaves), [(d, [n]) for n, d in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[n : n + 3] for n in range(0, len(nodes), 3)]
        for run in runs:
            for k, (_, below) in enumerate(run):
                for n in below:
                    paths[n] += "".join(d for d, _ in run[:k]) + "." + "".join(d for d, _ in run[k + 1 :]) + "/"
        nodes = [(digest(*(d for d, _ in run)), [n for _, below in run for n in below]) for run in runs]
    return nodes[0][0], paths


def plain_manifest(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        found = sorted(((r[0] is not None, r[0] or 0, leaf(r)) for r in by_source[source]))
        trees.append((found, *plain_tree([d for _, _, d in found])))
    root, upper = plain_tree([tree[1] for tree in trees])
    return sorted(
        (str(doc_id if given else None), d, subroot, root, path + above)
        for (found, subroot, paths), above in zip(trees, upper) for (given, doc_id, d), path in zip(found, paths)
    )


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: one large source, small and nameless ones, repeated rows and ids."""
    found = [(k * 7 % 2503, "large", "en", k, f"Text {k}\né") for k in range(2503)]
    found += [(k, "ab"[k % 2] + "é" * (k % 3), None, None, None) for k in range(40)]
    found += [(5, None, "de", 0, ""), (None, None, "de", 0, ""), (6, "", "x", 1, "long " * 100_000)] + [(9, "twice", "en", 1, "x")] * 2 + [(9, "twice", "en", 1, "y")]
    return [(*r, "p", "t", "d") for r in found]


def test_manifest_matches_a_plain_version(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = M.merkle_manifest(docs).collect()
    assert sorted((str(r.doc_id), *tuple(r)[1:5]) for r in got) == plain_manifest(rows)


def test_a_change_in_any_field_is_noticed(spark, rows):
    docs = spark.createDataFrame(rows[2400:2530], SCHEMA)
    changed = M.leaf_digest(docs, text=F.when(docs["doc_id"] % 2 == 0, F.translate("text", "\n", "")).otherwise(docs["text"]))
    found = M.merkle_manifest(docs.withColumn("changed", changed), keep=["changed"])
    found = found.select(
        (M.folded(F.col("leaf"), F.col("path")) == F.col("root")).alias("sound"),
        ((M.folded(F.col("changed"), F.col("path")) == F.col("root")) == (F.col("changed") == F.col("leaf"))).alias("noticed"),
        (F.col("changed") != F.col("leaf")).alias("changed"),
    ).collect()
    assert all(r.sound and r.noticed for r in found) and any(r.changed for r in found)


def test_one_document_is_its_own_root(spark):
    only = M.merkle_manifest(spark.createDataFrame([(1, "a", "en", 1, "x", "", "", "")], SCHEMA)).first()
    assert only.leaf == only.subroot == only.root and only.path == ""
    assert M.merkle_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
