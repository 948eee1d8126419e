"""Merkle proofs against trees built row by row.  All rows are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from strata.llm.merkle import folded_root, hex_text, proof_digest, prove_rows, row_digest

SCHEMA = "doc_id long, lang string, text string, tree int, place string, path int, root string"


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def written(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def levels_above(nodes, width):
    levels = [nodes]
    while len(levels[-1]) > 1:
        nodes = levels[-1]
        levels.append([digest(*nodes[i : i + width]) for i in range(0, len(nodes), width)])
    return levels


def siblings(levels, place, width):
    """Siblings of a node and its ancestors, left to right and level by level."""
    found = []
    for level in levels[:-1]:
        first = place - place % width
        found += [level[i] for i in range(first, min(first + width, len(level))) if i != place]
        place //= width
    return found


def expected(rows, width):
    """(id, leaf, subroot, root, digest of the proof) of every row, sorted."""
    trees = {}
    for key, lang, text in rows:
        leaf = digest(written(key), written(text))
        trees.setdefault(lang, []).append((key is not None, key or 0, leaf))
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    built = {lang: levels_above([leaf for *_, leaf in sorted(trees[lang])], width) for lang in order}
    top = levels_above([built[lang][-1][0] for lang in order], width)
    out = []
    for number, lang in enumerate(order):
        for place, (known, key, leaf) in enumerate(sorted(trees[lang])):
            proof = siblings(built[lang], place, width) + siblings(top, number, width)
            out.append((key if known else None, leaf, built[lang][-1][0], top[-1][0], digest(*proof)))
    return sorted(out, key=repr)


def proved(spark, rows, width):
    table = spark.createDataFrame([(*row, 1, "x", 2, "y") for row in rows], SCHEMA)
    leaves = table.withColumn("leaf", row_digest(F.col("doc_id"), F.col("text")))
    return prove_rows(leaves, "doc_id", "lang", width=width)


ODD = [(None, None, None), (None, "en", ""), (3, "en", "long " * 50_000), (4, "é", "naïve"), (4, "é", "naïve"), (4, "é", "other")]


@pytest.mark.parametrize("width", [2, 3, 5])
def test_proofs_match_trees_built_row_by_row(spark, width):
    rows = ODD + [(100 - i, "en", f"text {i}") for i in range(11)] + [(200 + i, "fr", "same") for i in range(8)]
    found = proved(spark, rows, width)
    texts = [hex_text(F.col(name)) for name in ("leaf", "subroot", "root")] + [hex_text(proof_digest(F.col("path")))]
    assert sorted(map(tuple, found.select("doc_id", *texts).collect()), key=repr) == expected(rows, width)
    assert found.where(folded_root(F.col("leaf"), F.col("path")) != F.col("root")).isEmpty()
    changed = folded_root(row_digest(F.col("doc_id"), F.lit("changed")), F.col("path"))
    assert found.where(changed == F.col("root")).isEmpty()


def test_no_rows_and_one_row(spark):
    assert proved(spark, [], 2).count() == 0
    only = proved(spark, [(1, "en", "text")], 2).first()
    assert only.leaf == only.subroot == only.root and only.path == []
