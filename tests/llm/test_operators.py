"""The text operators on small tables: brute-force results, exact round trips and odd rows.

All texts here are made up for the tests.
"""

import gc
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import lm_scoring, token_output
from strata.llm.components import connected_components
from strata.llm.decontamination import find_contained_items
from strata.llm.language_id import fit_languages, fuse_evidence, text_evidence
from strata.llm.line_dedup import drop_common_lines
from strata.llm.lm_scoring import score_texts
from strata.llm.mixing import mix_sources
from strata.llm.near_dedup import near_duplicate_classes, prob_min_hash
from strata.llm.quality_ranking import ACCEPT, UNIT, rank_quality, ranking_features, value_at
from strata.llm.quality_rules import judge_quality
from strata.llm.text_stats import repeated_words, text_stats
from strata.llm.toxicity import predict_toxicity

SCHEMA = (
    "doc_id long, text string, lang string, source string, "
    "key long, doc long, n long, line string, label int, bucket int, size int, block long"
)


def words(seed, number, letters="abcdefgh"):
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(number)]


def table(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, 1, 2, 3, "x", 4, 5, 6, 7) for row in rows], SCHEMA)


ODD = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\n\r\x0b\x0c ", "en", "a"),
    (None, "a text without an id", "en", "b"),
    (4, " ".join(words(1, 30_000)), "en", "b"),
    (5, "same text in two rows of one id", "en", "a"),
    (5, "same text in two rows of one id", "en", "a"),
    (6, "naïve café 中文 <|endoftext|> 😀 it's", None, "a"),
]


def run_all(spark, docs, tmp_folder):
    """Rows that each operator returns."""
    labels = spark.createDataFrame([(2, 1, 0), (4, 0, 1), (5, None, None)], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([(1, None), (2, "two words"), (None, "x")], "item_id long, text string")
    names, model = fit_languages(docs)
    evidence = text_evidence(docs, "doc_id", "text", model)
    evidence = evidence.withColumns({"declared": F.lit("en"), "host": F.lit("a.example.org")})
    path = f"{tmp_folder}/{random.random()}"
    token_output.write_tokens(docs, path, token_output.word_tokenizer_file())
    return {
        "rules": judge_quality(docs).count(),
        "ranking": rank_quality(docs, labels).count(),
        "toxicity": predict_toxicity(docs, labels).count(),
        "lines": drop_common_lines(docs).count(),
        "near": near_duplicate_classes(docs).count(),
        "lm": score_texts(docs, F.lit(True)).count(),
        "languages": fuse_evidence(evidence, names).count(),
        "tokens": token_output.read_tokens(spark, path).count(),
        "mix": mix_sources(docs, max_repeats=1.0).count(),
        "leaks": find_contained_items(docs, items).count(),
    }


def test_every_operator_keeps_odd_rows(spark, tmp_folder):
    found = run_all(spark, table(spark, ODD), tmp_folder)
    assert found.pop("leaks") == 0
    assert set(found.values()) == {len(ODD)}, found


def test_every_operator_accepts_an_empty_table(spark, tmp_folder):
    assert set(run_all(spark, table(spark, []), tmp_folder).values()) == {0}


def test_repeated_words_match_a_count_of_covered_positions():
    rng = random.Random(3)
    for _ in range(300):
        text = rng.choices([b"a", b"b", b"c"], k=rng.randint(0, 14))
        windows = [tuple(text[i : i + 3]) for i in range(len(text) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert repeated_words(text) == len(covered)


def test_votes_find_bad_text_without_labels(spark):
    good = [(i, " ".join(words(i, 80)), "en", "a") for i in range(60)]
    bad = [(100 + i, " ".join(w + "***" for w in words(i, 80)), "en", "a") for i in range(6)]
    bad += [(200 + i, "again and again " * 40, "en", "a") for i in range(6)]
    kept = {r.doc_id for r in judge_quality(table(spark, good + bad)).where("good").collect()}
    assert kept == set(range(60))


def test_ranking_separates_held_out_rows(spark):
    rows = [(i, " ".join(w + "$$" * (i % 4 == 0) for w in words(i, 60)), "en", "a") for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(100)], "doc_id long, quality int")
    scored = rank_quality(table(spark, rows), labels).collect()
    assert all(r.accepted == (r.doc_id % 4 != 0) for r in scored)


def test_ranking_learns_from_all_pairs_of_labelled_rows(spark):
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(300):
        better = i % 3 > 0
        marks = [w + "$!A7"[rng.randrange(4)] * (rng.random() < (0.3 if better else 0.5)) for w in words(i, rng.randint(5, 90))]
        rows.append((i, " ".join(marks), "en", "a"))
        labels.append((i, int(better)))
    docs = table(spark, rows)
    features = text_stats(docs).select("doc_id", *ranking_features().values()).orderBy("doc_id").toPandas()
    x = features.to_numpy(dtype=float)[:, 1:] / UNIT
    better = np.array([label == 1 for _, label in labels])
    gap = (x[better][:, None] - x[~better][None]).reshape(-1, x.shape[1])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        lose = 1 / (1 + np.exp(gap @ weights))
        curve = (gap * (lose * (1 - lose))[:, None]).T @ gap / len(gap) + 1e-3 * np.eye(len(weights))
        weights += np.linalg.solve(curve, gap.T @ lose / len(gap) - 1e-3 * weights)
    worth = x @ weights
    cut = np.sort(worth)[99:101].mean()
    want = 1 / (1 + np.exp(-(worth - cut) / worth.std() * 3) * (1 - ACCEPT) / ACCEPT)
    scored = rank_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int")).orderBy("doc_id").collect()
    assert np.abs(np.array([r.score for r in scored]) - want).max() < 1e-3


def test_value_at_a_rank_is_exact(spark):
    rng = random.Random(6)
    values = [rng.choice([rng.random(), 1e9 * rng.random(), 0.5, -3.0]) for _ in range(500)]
    column = spark.createDataFrame([(v,) for v in values], "v double")
    for rank in (0, 123, 250, 499):
        assert value_at(column, rank) == sorted(values)[rank]


def test_toxicity_generalises_to_held_out_rows(spark):
    def text(i):
        return " ".join(words(i, 60) + (["idiot", "scum"] if i % 5 == 0 else []))

    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int")
    found = predict_toxicity(table(spark, [(i, text(i), "en", "a") for i in range(300)]), labels).collect()
    assert all(r.is_toxic == (r.doc_id % 5 == 0) for r in found)


def test_common_lines_stay_in_the_last_document_only(spark):
    shared, rare = "This line is in many documents.", "Only two documents have this line."
    rows = [(i, f"own line {i}\n  {shared.upper()}\t\nshort", "en", "a") for i in range(7)]
    rows += [(7, f"{rare}\n{shared}\n{shared}", "en", "a"), (8, f"{rare}\n", "en", "a")]
    found = {r.doc_id: r for r in drop_common_lines(table(spark, rows)).collect()}
    assert found[0].kept_text == "own line 0\nshort" and found[0].n_dropped == 1
    assert found[7].kept_text == rows[7][1] and found[7].n_lines == 3
    assert found[8].kept_text == rows[8][1]


def test_two_texts_of_one_id_lose_their_own_lines(spark):
    shared = "This line is in many documents."
    rows = [(1, f"first\n{shared}", "en", "a"), (1, f"{shared}\nsecond", "en", "a")]
    rows += [(i, shared, "en", "a") for i in (2, 3)]
    found = drop_common_lines(table(spark, rows)).where("doc_id = 1").collect()
    assert {r.kept_text for r in found} == {"first", "second"}


def test_signatures_agree_as_often_as_the_weighted_sets(spark):
    rng = np.random.default_rng(5)
    elements = rng.integers(1 << 40, size=300).astype(np.uint64)
    a, b = np.ones(300), np.ones(300)
    a[200:], b[:100] = 0, 0
    a[150], b[150] = 40, 20
    sets = [(elements[w > 0], w[w > 0]) for w in (a, b)]
    owner = np.repeat([0, 1], [len(e) for e, _ in sets])
    signs = prob_min_hash(owner, np.concatenate([e for e, _ in sets]), np.concatenate([w for _, w in sets]), 2, 4000)
    both = np.flatnonzero((a > 0) & (b > 0))
    expected = sum(1 / np.maximum(a / a[i], b / b[i]).sum() for i in both)
    assert abs((signs[0] == signs[1]).mean() - expected) < 0.03


def test_copies_of_one_original_form_one_class(spark):
    """Edited copies are less alike than each is to the original."""
    original = words(1, 200)
    rows = [(50, " ".join(original), "en", "a")]
    for i in range(40):
        copy = list(original)
        for place in range(i, 200, 67):
            copy[place] = f"edit{i}"
        rows.append((i, " ".join(copy), "en", "a"))
    rows += [(100 + i, " ".join(words(100 + i, 200)), "en", "a") for i in range(20)]
    classes = {r.doc_id: r.class_id for r in near_duplicate_classes(table(spark, rows)).collect()}
    assert {classes[i] for i in range(40)} | {classes[50]} == {0}
    assert all(classes[100 + i] == 100 + i for i in range(20))


def test_copies_are_found_among_texts_that_share_a_passage(spark):
    """The passage fills crowded buckets with texts that are not alike."""
    passage = words(1, 400)
    own = [words(100 + i, 110) for i in range(40)]
    rows = [(i, " ".join(passage + own[i]), "en", "a") for i in range(40)]
    rows += [(100 + i, " ".join(passage + own[i][:-4]), "en", "a") for i in range(30, 40)]
    found = near_duplicate_classes(table(spark, rows), bands=3, band_rows=1).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i % 100 for i, *_ in rows}


def test_copies_are_found_if_only_one_repeats_a_line(spark):
    rows = []
    for i in range(20):
        text, line = words(i, 200), words(100 + i, 20)
        rows += [(i, " ".join(text + line), "en", "a"), (100 + i, " ".join(text + line * 1000), "en", "a")]
    found = near_duplicate_classes(table(spark, rows)).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i % 100 for i, *_ in rows}


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 40), (50, 50)], "a long, b long")
    labels = {r.node: r.label for r in connected_components(links).collect()}
    assert labels == {**dict.fromkeys(range(31), 0), 40: 40, 50: 40}


def test_items_are_found_inside_long_documents(spark):
    item = words(1, 40)
    edited = [*item[:20], "changed", *item[21:]]
    long = words(2, 5000)
    rows = [
        (1, " ".join(long[:2000] + item + long[2000:]).upper(), "en", "a"),
        (2, " ".join(long), "en", "a"),
        (3, " ".join(edited + long[:50]), "en", "a"),
        (4, " ".join(item[:20] + long), "en", "a"),
    ]
    items = spark.createDataFrame([(9, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: r.containment for r in find_contained_items(table(spark, rows), items).collect()}
    assert found == {1: 1.0, 3: pytest.approx(31 / 36)}


def test_mixing_meets_its_repetition_limit_and_budget(spark):
    rows = [(i, "one two three four", "en", "big" if i < 800 else "small") for i in range(900)]
    plan = mix_sources(table(spark, rows), max_repeats=3.0, block_tokens=400).toPandas()
    tokens = plan.groupby("source")["tokens"].sum()
    assert tokens["big"] == 3200 and abs(tokens["small"] - 1200) <= 4
    assert set(plan["doc_id"]) == set(range(900))
    whole = plan.groupby("block")["tokens"].sum().iloc[:-1]
    assert (abs(whole - 400) <= 8).all()


def test_mixing_meets_a_target_entropy(spark):
    rows = [(i, "word", "en", "abc"[(i >= 60) + (i >= 90)]) for i in range(100)]
    plan = mix_sources(table(spark, rows), target_entropy=1.0, max_repeats=None).toPandas()
    weights = plan.groupby("source")["weight"].first()
    assert -(weights * np.log(weights)).sum() == pytest.approx(1.0, abs=1e-6)


def test_token_shards_give_back_the_tokenizers_ids(spark, tmp_folder):
    rng = random.Random(4)
    texts = ["".join(rng.choices("aAbé ,.'s1\n\x0b\x1f Σ", k=rng.randint(0, 60))) for _ in range(200)]
    texts.append("<|endoftext|>A " * 3)
    docs = table(spark, [(1000 - i, text, "en", "a") for i, text in enumerate(texts)])
    path = f"{tmp_folder}/shards"
    token_output.write_tokens(docs, path, token_output.word_tokenizer_file())
    tokenizer = Tokenizer.from_file(token_output.word_tokenizer_file())
    start = 0
    for row in token_output.read_tokens(spark, path).orderBy("doc_id").collect():
        ids = [*tokenizer.encode(texts[1000 - row.doc_id], add_special_tokens=False).ids, 1]
        assert (row.start, list(np.frombuffer(row.ids, "<u4"))) == (start, ids)
        start += len(ids)


def test_plain_words_go_to_the_model_in_pieces():
    with open(token_output.word_tokenizer_file(), encoding="utf-8") as file:
        coder = token_output.WordTokenizer(file.read())
    whole = coder.tokenizer
    given = []

    class Recorder:
        def encode_batch_fast(self, words, **options):
            given.extend(words)
            return whole.encode_batch_fast(words, **options)

    coder.tokenizer = Recorder()
    rng = random.Random(5)
    alphabet = "aZéÉßÿ'strevmlld09,.-<$~" * 3 + "×º²Σ中|\u0301\x01 \n"  # made-up words of letters and signs
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 80))) for _ in range(400)] + ["they'll, it's <b>99%</b>"]
    for some in (texts[:150], texts[150:]):
        ids, sizes = coder.encode([text.encode() for text in some], 1)
        for text, own in zip(some, np.split(ids, np.cumsum(sizes)), strict=False):
            assert own.tolist() == [*whole.encode(text, add_special_tokens=False).ids, 1], text
    assert given and all("<|" in word or set(word) & set("×º²Σσ中\u0301\x01") for word in given)


def test_words_share_their_pieces():
    with open(token_output.word_tokenizer_file(), encoding="utf-8") as file:
        coder = token_output.WordTokenizer(file.read())
    coder.encode([b"word word, (word)", b"Word. word,"], 1)
    assert set(coder.known) == {"\n", "word", ",", "(", ")", "."}


def test_shards_hold_whole_documents_in_order(monkeypatch):
    monkeypatch.setattr(token_output, "SHARD_TOKENS", 50)
    for sizes in ([3] * 100, [400, 1, 1], [1, 1, 400], [7], [1, 99, 1, 99, 1]):
        docs, ids = list(range(len(sizes))), np.arange(sum(sizes))
        cut = list(token_output.in_shards(docs, ids, np.array(sizes)))
        assert sum((some for some, _, _ in cut), []) == docs
        assert np.concatenate([own for _, own, _ in cut]).tolist() == ids.tolist()
        assert all(len(own) == counts.sum() > 0 for _, own, counts in cut)
        assert len(cut) == 6 or len(sizes) < 100


def test_a_worker_keeps_no_words_after_writing_tokens(spark, tmp_folder):
    docs = table(spark, [(i, " ".join(words(i, 50)), "en", "a") for i in range(40)])
    token_output.write_tokens(docs, f"{tmp_folder}/shards", token_output.word_tokenizer_file())

    def held(batches):
        for batch in batches:
            found = sum(type(thing).__name__ == "WordTokenizer" for thing in gc.get_objects())
            yield batch.assign(id=found)

    assert {row.id for row in spark.range(8, numPartitions=4).mapInPandas(held, "id long").collect()} == {0}


def test_one_document_is_decoded_alone():
    ids = np.array([5, 6, 7, 5, 6, 7, 5, 6, 1] * 60 + [5, 5, 5, 5, 1] * 30, dtype=np.uint32)
    stops = np.flatnonzero(ids == 1) + 1
    sequence, rules, sizes, places = token_output.compress(ids, np.r_[0, stops[:-1]], 1, 10)
    shard = {
        "first_rule": 10,
        "rules": rules.astype("<u2").tobytes(),
        "rule_tokens": sizes.astype("<u4").tobytes(),
        "sequence": sequence.astype("<u2").tobytes(),
        "doc_positions": places,
    }
    assert len(sequence) < len(ids) / 2
    left = Counter((a, b) for a, b in zip(sequence.tolist(), sequence[1:].tolist()) if 1 not in (a, b))
    assert max(left.values(), default=0) < token_output.MIN_COUNT
    assert (token_output.decode(shard) == ids).all()
    for i in (0, 59, 60, 89):
        assert (token_output.decode(shard, i) == ids[stops[i] - (9 if i < 60 else 5) : stops[i]]).all()


def test_language_model_beats_its_base_on_held_out_texts(spark):
    chain = {w: words(w, 3) for w in words(7, 40, "xyz")}
    rng = random.Random(1)
    texts = {i: " ".join(x for w in rng.choices(list(chain), k=40) for x in (w, *chain[w])) for i in range(80)}
    training = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    found = score_texts(table(spark, [(i, t, "en", "a") for i, t in texts.items()]), training).collect()
    tokens = {i: [*t.split(), "\n"] for i, t in texts.items()}
    counts = Counter(w for i, t in tokens.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in t)
    total = counts.total()
    for row in found:
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens[row.doc_id])
        assert row.base_score == pytest.approx(base) and row.train_tokens == total
        assert row.n_known == sum(counts[w] > 0 for w in tokens[row.doc_id])
        assert row.score > 0.7 * base


def test_scores_do_not_depend_on_how_rows_are_split(spark):
    docs = table(spark, [(i, " ".join(words(i % 9, 30 + i, "xyz")), "en", "a") for i in range(60)])
    whole, split = (
        {r.doc_id: r.score for r in score_texts(docs.repartition(n), F.col("doc_id") % 5 > 0).collect()} for n in (1, 16)
    )
    assert split == pytest.approx(whole, rel=1e-9)


@pytest.mark.parametrize("fanout", [1, 3])
def test_relayed_requests_get_the_same_counts(spark, monkeypatch, fanout):
    docs = table(spark, [(i, " ".join(words(i % 9, 30 + i, "xyz")), "en", "a") for i in range(60)]).repartition(16)
    direct = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 5 > 0).collect()}
    monkeypatch.setattr(lm_scoring, "FANOUT", fanout)
    relayed = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 5 > 0).collect()}
    assert relayed.keys() == direct.keys()
    for key, row in direct.items():
        assert tuple(relayed[key]) == pytest.approx(tuple(row), rel=1e-9)


def test_short_pages_follow_the_other_evidence(spark):
    docs = [(i, " ".join(words(i, 30, "abcd")), "aa", "s") for i in range(40)]
    docs += [(100 + i, " ".join(words(i, 30, "wxyz")), "bb", "s") for i in range(40)]
    names, model = fit_languages(table(spark, docs))
    pages = table(spark, [*docs, (900, "", None, None), (901, "", None, None)])
    evidence = text_evidence(pages, "doc_id", "text", model)
    second = F.col("doc_id").between(100, 200) | (F.col("doc_id") == 901)
    evidence = evidence.withColumns(
        {"declared": F.lit(""), "host": F.when(second, "www.b.example").otherwise("www.a.example")}
    )
    found = {r.doc_id: r.lang for r in fuse_evidence(evidence, names).collect()}
    assert found == {i: "bb" if 100 <= i < 200 or i == 901 else "aa" for i in found}
