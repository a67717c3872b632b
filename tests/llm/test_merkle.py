"""The Merkle manifest against a plain recursive tree over made-up rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from panelcast.llm import merkle

SCHEMA = "doc_id long, lang string, text string, root string, tree int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(nodes, fanout):
    """The top node and, for every node, its siblings level by level."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, merged = [], []
        for start in range(0, len(nodes), fanout):
            run = nodes[start : start + fanout]
            for k in range(len(run)):
                for i in members[start + k]:
                    paths[i].append(("".join(run[:k]), "".join(run[k + 1 :])))
            above.append(digest(*run))
            merged.append(sum(members[start : start + fanout], []))
        nodes, members = above, merged
    return nodes[0], paths


def plain_manifest(rows, fanout):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(*row[:3])))
    langs = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [plain_tree([x[2] for x in sorted(groups[name])], fanout) for name in langs]
    root, upper = plain_tree([top for top, _ in trees], fanout)
    out = []
    for name, (top, paths), rest in zip(langs, trees, upper):
        out += [(x[2], top, root, path + rest) for x, path in zip(sorted(groups[name]), paths)]
    return sorted(out)


def manifest(spark, rows, fanout):
    docs = spark.createDataFrame([(*row, "taken", 7) for row in rows], SCHEMA)
    leaves = docs.withColumn("digest", merkle.row_digest(F.col("doc_id"), F.col("lang"), F.col("text")))
    return merkle.manifest(leaves, "lang", "doc_id", fanout)


@pytest.mark.parametrize("fanout", [2, 3])
def test_every_leaf_has_the_siblings_of_a_plain_tree(spark, monkeypatch, fanout):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", 2)  # so that small trees recurse
    rows = [(i, "en", f"text {i}") for i in range(39)] + [(i, "é", "x" * i) for i in range(50, 55)]
    rows += [(60, None, None), (61, None, ""), (70, "de", "one"), (70, "de", "one"), (None, "de", "two"), (71, "", "long " * 50_000)]
    found = manifest(spark, rows, fanout).collect()
    got = sorted((r["digest"], r["subroot"], r["root"], [tuple(s) for s in r["path"]]) for r in found)
    assert got == plain_manifest(rows, fanout)
    assert {r["tree"] for r in found} == {7}


def test_the_root_follows_from_a_leaf_and_its_path_only_if_nothing_changed(spark):
    found = manifest(spark, [(i, "en" if i % 3 else "de", str(i)) for i in range(300)], 2)
    wrong = F.sha2(F.lit("another row"), 256)
    checks = found.select(
        (merkle.fold(F.col("digest"), F.col("path")) == F.col("root")).alias("right"),
        (merkle.fold(wrong, F.col("path")) == F.col("root")).alias("wrong"),
    )
    assert checks.distinct().collect() == [(True, False)]


def test_an_empty_dataset_gives_no_rows(spark):
    assert manifest(spark, [], 2).count() == 0
