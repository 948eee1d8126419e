"""Groups spelling variants of the words in a corpus.

A word's letters are counted into a vector.  One inserted, deleted or
replaced letter moves that vector by an L1 distance of at most two, so the
near words of a word lie in a small box around its vector.  Words of each
length form a k-d tree over these vectors: a node splits its words by the
count of one letter.  A search takes one letter more, one less or both along
and enters only subtrees whose box it can still reach.  The words it meets
there are then compared letter by letter.

The upper levels of the trees are learned from a bounded sample and deal all
words out to cells, one group of rows each; every word also goes to the
other cells its search enters.  The task of a cell builds the lower levels
over all of the cell's words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.texts import per_text, stored

MIN_LETTERS = 5
MIN_COUNT = 3
SAMPLED_WORDS = 1 << 17
CELL_WORDS = 2048
LEAF_WORDS = 32
HELD_PAIRS = 1 << 20

# In Latin-1, one byte a letter: a to z and U+00C0 to U+00FF; all others separate words.
LETTERS = bytes(range(ord("a"), ord("z") + 1)) + bytes(range(0xC0, 0x100))
ONLY_LETTERS = bytes(b if b in LETTERS else ord(" ") for b in range(256))
LETTER_NUMBER = np.zeros(256, dtype=np.int64)
LETTER_NUMBER[list(LETTERS)] = np.arange(len(LETTERS))

FREE, SPENT = -1, -2


def letter_runs(text: bytes) -> list[bytes]:
    """The runs of letters of a UTF-8 text, with A-Z in lower case, in Latin-1."""
    return text.lower().decode("utf-8", "replace").encode("latin-1", "replace").translate(ONLY_LETTERS).split()


def count_words(df: DataFrame, text: str = "text", letters: int = MIN_LETTERS, least: int = MIN_COUNT) -> DataFrame:
    """(``word``, ``n``) for words of at least ``letters`` letters that occur at least ``least`` times overall."""

    def count(keys: list, texts: list[bytes]) -> pd.DataFrame:
        found = Counter()
        for one in texts:
            found.update(letter_runs(one))
        words = {word.decode("latin-1"): n for word, n in found.items() if len(word) >= letters}
        return pd.DataFrame({"word": pd.Series(words.keys(), dtype=object), "n": pd.Series(words.values(), dtype="int64")})

    texts_only = df.select(F.lit(0).alias("key"), F.col(text).alias("text"))
    counts = per_text(texts_only, "key", "text", count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


class Words:
    """Words of one length or several, as letter-count vectors and as rows of letters."""

    def __init__(self, words: list[str]):
        coded = [word.encode("latin-1") for word in words]
        self.length = np.fromiter(map(len, coded), dtype=np.int64, count=len(coded))
        self.letters = LETTER_NUMBER[np.frombuffer(b"".join(coded), dtype=np.uint8)]
        places = np.repeat(np.arange(len(coded)) * len(LETTERS), self.length) + self.letters
        self.counts = np.bincount(places, minlength=len(coded) * len(LETTERS)).reshape(len(coded), len(LETTERS)).astype(np.int32)

    def rows(self, length: int) -> np.ndarray:
        """The letters as a matrix; all words have that length."""
        return self.letters.reshape(-1, length).astype(np.uint8)


class LetterTree:
    """A k-d tree over letter counts; ``members`` lists the points of leaf k from ``starts[k]`` to ``starts[k + 1]``."""

    def __init__(self, counts: np.ndarray, leaf_size: int):
        letter, limit, child, leaf, members = [0], [0], [0], [0], []
        open_nodes = [(0, np.arange(len(counts)))]
        while open_nodes:
            node, points = open_nodes.pop()
            own = counts[points]
            limits = own.sum(axis=0) // max(len(points), 1)
            above = (own > limits).sum(axis=0)
            best = int(np.argmax(np.minimum(above, len(points) - above)))
            if len(points) <= leaf_size or not above[best]:
                letter[node], leaf[node] = -1, len(members)
                members.append(points)
                continue
            letter[node], limit[node], child[node] = best, int(limits[best]), len(letter)
            high = own[:, best] > limits[best]
            for part in (points[~high], points[high]):
                open_nodes.append((len(letter), part))
                for column in (letter, limit, child, leaf):
                    column.append(0)
        self.letter, self.limit, self.child, self.leaf = map(np.array, (letter, limit, child, leaf))
        self.starts = np.concatenate([[0], np.cumsum([len(m) for m in members])])
        self.members = np.concatenate(members)

    def search(self, counts: np.ndarray, more: bool, less: bool) -> tuple[np.ndarray, np.ndarray]:
        """(point, leaf) for every leaf a point reaches with one letter ``more``, one ``less`` or both, and its own leaf."""
        point = np.arange(len(counts))
        node = np.zeros(len(counts), dtype=np.int64)
        added = np.full(len(counts), FREE if more else SPENT)
        taken = np.full(len(counts), FREE if less else SPENT)
        done = []
        while len(point):
            at_leaf = self.letter[node] < 0
            done.append((point[at_leaf], self.leaf[node[at_leaf]]))
            point, node, added, taken = (x[~at_leaf] for x in (point, node, added, taken))
            letter, limit, child = self.letter[node], self.limit[node], self.child[node]
            count = counts[point, letter] + (added == letter) - (taken == letter)
            rise = (count == limit) & (added == FREE) & (taken != letter)
            fall = (count == limit + 1) & (taken == FREE) & (added != letter)
            node = np.concatenate([child + (count > limit), child[rise] + 1, child[fall]])
            point = np.concatenate([point, point[rise], point[fall]])
            added, taken = (
                np.concatenate([added, letter[rise], added[fall]]),
                np.concatenate([taken, taken[rise], letter[fall]]),
            )
        return tuple(np.concatenate(column) for column in zip(*done)) if done else (point, node)


def one_edit_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which rows of letters differ by one replaced letter or, if ``long`` has one more column, by one inserted letter."""
    width = short.shape[1]
    if width == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    ahead = np.logical_and.accumulate(short == long[:, :width], axis=1).sum(axis=1)
    behind = np.logical_and.accumulate(short[:, ::-1] == long[:, :0:-1], axis=1).sum(axis=1)
    return ahead + behind >= width


def _signature(counts: np.ndarray) -> np.ndarray:
    """Parities of the letter counts in 64 bits; they differ in no more bits than the L1 distance of the counts."""
    odd = (counts & 1).astype(bool)
    folded = np.zeros((len(counts), 64), dtype=bool)
    folded[:] = odd[:, :64]
    folded[:, : len(LETTERS) - 64] ^= odd[:, 64:]
    return np.packbits(folded, axis=1).view(np.uint64).ravel()


def near_in_cell(members: list[str], searching: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(searching word, member) for all words one edit apart; each list holds words of one length."""
    words, others = Words(members), Words(searching)
    length, other_length = int(words.length[0]), int(others.length[0])
    tree = LetterTree(words.counts, LEAF_WORDS)
    query, leaf = tree.search(others.counts, more=True, less=length == other_length)
    rows, other_rows = words.rows(length), others.rows(other_length)
    signs, other_signs = _signature(words.counts), _signature(others.counts)
    sizes = np.diff(tree.starts)[leaf]
    ends = np.cumsum(sizes)
    for part in np.split(np.arange(len(query)), np.searchsorted(ends, np.arange(HELD_PAIRS, ends[-1], HELD_PAIRS))):
        size = sizes[part]
        asking = np.repeat(query[part], size)
        offset = np.arange(len(asking)) - np.repeat(np.cumsum(size) - size, size)
        member = tree.members[np.repeat(tree.starts[leaf[part]], size) + offset]
        likely = np.bitwise_count(other_signs[asking] ^ signs[member]) <= 2
        asking, member = asking[likely], member[likely]
        near = one_edit_apart(other_rows[asking], rows[member])
        yield asking[near], member[near]


def _cell_trees(vocabulary: DataFrame, cell_words: int) -> dict[int, LetterTree]:
    """The upper levels of the tree of each word length, from at most about ``SAMPLED_WORDS`` words."""
    share = min(1.0, SAMPLED_WORDS / max(vocabulary.count(), 1))
    chosen = F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < int(share * (1 << 30))
    words = vocabulary.where(chosen).select("word").orderBy("word").toPandas()["word"]
    return {
        int(length): LetterTree(Words(own.tolist()).counts, max(int(cell_words * share), 8))
        for length, own in words.groupby(words.str.len())
    }


def near_words(vocabulary: DataFrame, cell_words: int = CELL_WORDS) -> DataFrame:
    """Both directions of every pair of words one edit apart: ``word``, ``other`` and ``other_n``."""
    trees = _cell_trees(vocabulary, cell_words)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A word as a member of its own cell, and as one searching the cells it can reach."""
        for batch in batches:
            for length, own in batch.groupby(batch["word"].str.len()):
                counts = Words(own["word"].tolist()).counts
                home = np.zeros(len(own), dtype=np.int64)
                if length in trees:
                    point, home_leaf = trees[length].search(counts, more=False, less=False)
                    home[point] = home_leaf
                yield own.assign(length=length, cell=home, member=True)
                for target in (length, length + 1):
                    if target not in trees:
                        point, leaf = np.arange(len(own)), np.zeros(len(own), dtype=np.int64)
                    else:
                        point, leaf = trees[target].search(counts, more=True, less=target == length)
                    if target == length:  # a pair of equal length is found from the lower cell
                        point, leaf = point[leaf > home[point]], leaf[leaf > home[point]]
                    yield own.iloc[point].assign(length=target, cell=leaf, member=False)

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        members = cell[cell["member"]]
        found = [(members.iloc[:0], members.iloc[:0])]
        if len(members):
            searching, length = cell[~cell["member"]], members["word"].str.len().iloc[0]
            same = searching["word"].str.len() == length
            for others, inside in ((members, True), (searching[same], False), (searching[~same], False)):
                if len(others):
                    for a, b in near_in_cell(members["word"].tolist(), others["word"].tolist()):
                        if inside:
                            a, b = a[a < b], b[a < b]
                        found.append((others.iloc[a], members.iloc[b]))
        a, b = (pd.concat(side) for side in zip(*found))
        return pd.DataFrame(
            {
                "word": np.concatenate([a["word"], b["word"]]),
                "other": np.concatenate([b["word"], a["word"]]),
                "other_n": np.concatenate([b["n"], a["n"]]).astype(np.int64),
            }
        )

    dealt = vocabulary.select("word", "n").mapInPandas(deal, "word string, n long, length int, cell long, member boolean")
    return dealt.groupBy("length", "cell").applyInPandas(search, "word string, other string, other_n long")


def follow_forms(forms: DataFrame) -> DataFrame:
    """(``word``, ``root``): the last word reached from ``word`` over its ``form``, the form's form and so on.

    Every round doubles the steps taken.  Forms must not lead in a circle.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        if longer.where("next IS NOT NULL").isEmpty():
            return longer.select("word", "root")
        roots = longer.select("word", "root")


def group_variants(df: DataFrame, text: str = "text", ratio: int = 2, cell_words: int = CELL_WORDS) -> DataFrame:
    """One row per word of the texts that is long and frequent enough to judge (see ``count_words``).

    Two words are near if they differ by exactly one inserted, deleted or
    replaced letter.  ``form`` is the near word that occurs most often (the
    first in code-point order, if several do), unless it occurs less than
    ``ratio`` times as often as the word; then ``form`` is null.  ``root`` is the last word reached from
    form to form, the word itself if it has none.  ``n``, ``n_near`` and
    ``form_n`` count occurrences, near words and the form's occurrences.
    Null and empty texts have no words.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its word, or forms could lead in a circle")
    vocabulary = stored(count_words(df, text), "vocabulary")
    near = near_words(vocabulary, cell_words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best")
    )
    judged = vocabulary.join(near, "word", "left")
    frequent = -F.col("best.rank") >= ratio * F.col("n")
    judged = stored(
        judged.select(
            "word",
            F.when(frequent, F.col("best.other")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, -F.col("best.rank")).alias("form_n"),
        ),
        "forms",
    )
    roots = follow_forms(judged.where("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
