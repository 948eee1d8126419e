"""Spelling variants against a comparison of all words.  All words are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from strata.llm import spelling
from tests.llm.test_operators import ODD, table


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts):
    counts = Counter()
    for text in texts:
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        counts.update(re.findall("[a-zÀ-ÿ]+", lowered))
    counts = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None
    rows = set()
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, counts[word], len(near[word]), counts.get(forms[word])))
    return rows


def misspelt_texts():
    rng = random.Random(2)
    stems = ["".join(rng.choices("abcdeéß", k=rng.randint(4, 9))) for _ in range(60)]
    texts = []
    for i in range(300):
        line = []
        for _ in range(40):
            word = stems[min(int(rng.expovariate(0.1)), 59)]
            if rng.random() < 0.4:
                at = rng.randrange(len(word))
                word = word[:at] + rng.choice(["", "a", "É", "xy", word[at] * 2]) + word[at + 1 :]
            line.append(word.upper() if word.isascii() and rng.random() < 0.1 else word)
        texts.append(rng.choice([" ", ", ", "-", "œ", "7"]).join(line))
    return texts + [None, "", "loooooong" * 500, "loooooong" * 500, "loooooong" * 500]


@pytest.mark.parametrize("cell_words", [8, 2048])
def test_variants_match_a_comparison_of_all_words(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spelling, "LEAF_WORDS", 4)
    texts = misspelt_texts()
    docs = table(spark, [(i, text, "en", "a") for i, text in enumerate(texts)])
    found = [tuple(r) for r in spelling.group_variants(docs, cell_words=cell_words).collect()]
    want = expected(texts)
    assert len(found) == len(want) and set(found) == want
    assert sum(form is not None for _, form, *_ in want) > 50


def test_few_sampled_words_find_the_same_pairs(spark, monkeypatch):
    texts = misspelt_texts()
    docs = table(spark, [(i, text, "en", "a") for i, text in enumerate(texts)])
    monkeypatch.setattr(spelling, "SAMPLED_WORDS", 40)
    assert {tuple(r) for r in spelling.group_variants(docs, cell_words=8).collect()} == expected(texts)


def test_odd_rows_and_an_empty_table(spark):
    found = {tuple(r) for r in spelling.group_variants(table(spark, ODD)).collect()}
    assert found == expected([row[1] for row in ODD])
    assert spelling.group_variants(table(spark, [])).count() == 0
