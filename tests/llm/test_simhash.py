"""SimHash components against a comparison of all pairs.  All texts are made up for the tests."""

import random

import xxhash

from strata.llm import simhash
from tests.llm.test_operators import ODD, table, words


def fingerprint(text):
    tokens = (text or "").lower().split()
    shingles = [" ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, 1))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints):
    """Smallest reachable key of each key, by comparing all pairs until nothing changes."""
    label = {key: key for key in prints}
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    changed = True
    while changed:
        changed = False
        for a, b in near:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def edited_copies():
    rng = random.Random(5)
    rows = []
    for i in range(240):
        text = words(i // 40, 300)
        for _ in range(i % 3):
            text[rng.randrange(len(text))] = "changed"
        rows.append((1000 - i, " ".join(text), "en", "a"))
    return rows + [(2000, None, None, None), (2001, " \n", "en", "a"), (2002, "two words", "en", "a")]


def test_components_match_a_comparison_of_all_pairs(spark, monkeypatch):
    rows = edited_copies()
    prints = {key: fingerprint(text) for key, text, *_ in rows}
    want = components(prints)
    assert len(set(want.values())) < len(rows) / 2
    for crowd in (1, 8, 1000):  # all, some or no buckets are crowded
        monkeypatch.setattr(simhash, "SMALL_BUCKET", crowd)
        found = {r.doc_id: r for r in simhash.simhash_components(table(spark, rows)).collect()}
        assert {key: r.component_id for key, r in found.items()} == want
        assert {key: r.fingerprint % (1 << 64) for key, r in found.items()} == prints


def test_every_pair_of_near_bit_patterns_is_joined(spark):
    rng = random.Random(1)
    base = rng.getrandbits(64)
    values = {base} | {base ^ 1 << i ^ 1 << j for i in range(0, 64, 7) for j in range(i + 1, 64, 5)}
    values |= {rng.getrandbits(64) for _ in range(50)}
    signed = {v - (1 << 64) if v >> 63 else v for v in values}
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "f long")).collect()
    joined = simhash.connected_components(spark.createDataFrame([(r.a, r.b) for r in links], "a long, b long"))
    found = {r.node: r.label for r in joined.collect()}
    want = components({v: v % (1 << 64) for v in signed})
    assert all(found.get(v, v) == label for v, label in want.items())


def test_odd_rows_and_an_empty_table(spark):
    found = simhash.simhash_components(table(spark, ODD)).collect()
    assert len(found) == len(ODD)
    assert {r.component_id for r in found if r.doc_id in (1, 2, 3)} == {1}
    assert simhash.simhash_components(table(spark, [])).count() == 0
