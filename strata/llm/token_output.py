"""Token ids of a corpus in grammar-compressed shards.

Documents are tokenised in id order and cut into shards of about half a
million tokens.  Re-Pair compresses a shard: frequent pairs of neighbouring
symbols are replaced by new symbols, again and again, and the shard keeps
the rules with the number of tokens each one expands to.  With the position of every
document in the compressed sequence, one document can be decoded without
the rest of its shard.
"""

from __future__ import annotations

import json
import os
import re
from codecs import charmap_decode
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from strata.llm.texts import in_chunks

SHARD_TOKENS = 1 << 19
SYMBOLS = 1 << 16  # ids and rules together, so that a symbol takes two bytes
MIN_COUNT = 5  # a rule takes as much room as four symbols
CACHED_PARTS = 400_000

# How the usual word-level tokenizers fold and cut a text.
NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
PRE_TOKENIZER = {
    "type": "Sequence",
    "pretokenizers": [
        {
            "type": "Split",
            "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
            "behavior": "Removed",
            "invert": True,
        },
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
    ],
}
# The same cuts for plain words: printable ASCII and the accented letters of Latin-1.
ACCENTED = "".join(c for c in map(chr, range(0xC0, 0x100)) if c.isalpha())
PLAIN = f"^[!-~{ACCENTED}]*$"
PIECES = re.compile(rf"\n|'s|'t|'re|'ve|'m|'ll|'d|[a-z{ACCENTED}]+|[0-9]|[^\na-z{ACCENTED}0-9]+").findall

SHARDS = (
    "part int, shard int, part_start long, n_tokens long, docs array<long>, doc_tokens array<int>, "
    "doc_positions array<int>, first_rule int, rules binary, rule_tokens binary, sequence binary"
)


@cache
def _loaded(definition: str) -> Tokenizer:
    """One tokenizer per worker process, since building one takes a while."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already keep all cores busy
    return Tokenizer.from_str(definition)


@cache
def _cuts_like_pieces(definition: str) -> bool:
    """Whether the tokenizer cuts plain words as ``PIECES`` does, before its model sees them."""
    rules = json.loads(definition)
    named = all(token["content"].startswith("<|") for token in rules.get("added_tokens") or [])
    return named and rules.get("normalizer") == NORMALIZER and rules.get("pre_tokenizer") == PRE_TOKENIZER


class WordTokenizer:
    """Token ids of whole texts; parts of words are tokenised once and remembered.

    Only for tokenizers that drop white space, whose ids of a text are
    those of its words one after another.  If the tokenizer also cuts words
    at punctuation in the usual way, its model gets each piece of plain
    words once; all other words take the tokenizer's whole way.
    """

    def __init__(self, definition: str):
        self.tokenizer = _loaded(definition)
        self.model = self.tokenizer.model
        self.folds_case = self.tokenizer.encode("A").ids == self.tokenizer.encode("a").ids
        self.cuts = _cuts_like_pieces(definition)
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        table = [chr(byte) for byte in range(256)]
        for letter in ACCENTED:
            for byte, character in zip(letter.encode(), as_bytes.pre_tokenize_str(letter)[0][0]):
                table[byte] = character
        self.characters = "".join(table)  # that stand for the bytes of plain words
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {"\n": 0}  # the mark before each word, without ids
        self.ids = np.zeros(0, dtype=np.uint32)
        self.ends = np.zeros(2, dtype=np.int64)

    def _remember(self, parts: list[str], coded: list[list[int]]) -> None:
        sizes = np.fromiter(map(len, coded), dtype=np.int64, count=len(coded))
        ids = np.fromiter(chain.from_iterable(coded), dtype=np.uint32, count=sizes.sum())
        self.known.update(zip(parts, range(len(self.known), len(self.known) + len(parts))))
        self.ids = np.concatenate([self.ids, ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])

    def _learn_pieces(self, pieces: list[str]) -> None:
        spelled, _ = charmap_decode("\n".join(pieces).encode(), "strict", self.characters)
        coded = map(self.model.tokenize, spelled.split("\n") if pieces else [])
        self._remember(pieces, [[token.id for token in tokens] for tokens in coded])

    def _learn_words(self, words: list[str]) -> None:
        coded = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        self._remember(words, [word.ids for word in coded])

    def _ids_of_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and where those of each word start and end."""
        plain = pc.and_(pc.match_substring_regex(words, PLAIN), pc.invert(pc.match_substring(words, "<|")))
        plain = plain.to_numpy(zero_copy_only=False) & self.cuts
        spelled = words.to_numpy(zero_copy_only=False)
        others = spelled[~plain].tolist()
        pieces = PIECES("\n".join(["", *spelled[plain]]).lower())
        parts = pa.array(chain(pieces, chain.from_iterable(("\n", word) for word in others)), pa.large_string())
        parts = parts.dictionary_encode()
        distinct = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn_words([word for word in others if word not in self.known])
        self._learn_pieces([piece for piece in distinct if piece not in self.known])
        index = np.fromiter(map(self.known.__getitem__, distinct), dtype=np.int64, count=len(distinct))
        index = index[parts.indices.to_numpy()]
        starts, ends = self.ends[index], self.ends[index + 1]
        before = np.concatenate([[0], np.cumsum(ends - starts)])
        order = np.argsort(~plain, kind="stable")
        marks = np.flatnonzero(index == 0)
        bounds = np.zeros((2, len(words)), dtype=np.int64)
        bounds[:, order] = before[marks], before[np.append(marks[1:], len(index))]
        return gathered(self.ids, starts, ends), *bounds

    def encode(self, texts: list[bytes], end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, with ``end`` after each text, and the number of ids of each text."""
        if len(self.known) > CACHED_PARTS:
            self.clear()
        # Lower case would hide the name of a special token, which begins with "<|".
        texts = [t.lower() if self.folds_case and b"<|" not in t else t for t in texts]
        split = pc.ascii_split_whitespace(pa.array([t.decode("utf-8", "replace") for t in texts], pa.large_string()))
        flat = split.flatten().dictionary_encode()
        ids, starts, ends = self._ids_of_words(flat.dictionary)
        index = flat.indices.to_numpy()
        starts, ends = starts[index], ends[index]
        before = np.concatenate([[0], np.cumsum(ends - starts)])
        stops = before[split.offsets.to_numpy()[1:]]
        return np.insert(gathered(ids, starts, ends), stops, end), np.diff(stops, prepend=0) + 1


def gathered(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The runs values[start:end] one after another."""
    sizes = ends - starts
    moved = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    return values[moved + np.arange(len(moved))]


def sorted_with(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both arrays in the order of the keys, then of the values; all are unsigned 32-bit integers."""
    both = np.empty((len(keys), 2), dtype="<u4")
    both[:, 0], both[:, 1] = values, keys
    both = np.sort(both.view("<u8")[:, 0]).view("<u4").reshape(-1, 2)
    return both[:, 1], both[:, 0]


def compress(
    ids: np.ndarray, starts: np.ndarray, end: int, first_rule: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair: the sequence, the rules (pairs of symbols), tokens per rule and the new ``starts``.

    Each round replaces the most frequent pairs at once, from the left where
    they overlap, and spends at most half of the free symbols, so that pairs
    which only arise from its rules get theirs.  It ends when no pair is
    frequent or no symbol is free.  ``end`` is never part of a pair, so no
    rule reaches over the end of a document.
    """
    # Replaced symbols keep their place; each symbol knows the places of its neighbours.
    sequence = np.append(ids, end).astype(np.uint32)
    right = np.arange(1, len(sequence) + 1, dtype=np.uint32)
    left = np.arange(len(sequence), dtype=np.uint32) - np.uint32(1)
    kept = sequence != end
    tokens = np.ones(SYMBOLS, dtype=np.int64)
    rules = np.zeros((0, 2), dtype=np.uint32)
    spots = np.flatnonzero(kept)
    while free := SYMBOLS - first_rule - len(rules):
        second = sequence[right[spots]]
        spots, second = spots[second != end], second[second != end]
        pairs, spots = sorted_with((sequence[spots] << np.uint32(16)) | second, spots)
        opens = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)])
        counts = np.diff(opens, append=len(pairs))
        opens, counts = opens[counts >= MIN_COUNT], counts[counts >= MIN_COUNT]
        chosen = np.sort(np.argsort(-counts, kind="stable")[: -(-free // 2)])
        if not len(chosen):
            break
        number = first_rule + len(rules)
        new = np.stack([pairs[opens[chosen]] >> np.uint32(16), pairs[opens[chosen]] & np.uint32(0xFFFF)], axis=1)
        tokens[number : number + len(new)] = tokens[new[:, 0]] + tokens[new[:, 1]]
        rules = np.concatenate([rules, new])
        places = gathered(spots, opens[chosen], opens[chosen] + counts[chosen])
        places, rule = sorted_with(places, np.repeat(np.arange(number, number + len(new)), counts[chosen]))
        # Of pairs that overlap, every second one stays as it is.
        index = np.arange(len(places))
        opening = np.append(True, right[places[:-1]] != places[1:])
        apart = (index - np.maximum.accumulate(np.where(opening, index, 0))) % 2 == 0
        places = places[apart]
        gone = right[places]
        sequence[places] = rule[apart]
        kept[gone] = False
        right[places] = right[gone]
        left[right[gone]] = places
        # Only a pair that was frequent or has a new symbol can be frequent in the next round.
        live = np.zeros(len(sequence), dtype=bool)
        live[gathered(spots, opens, opens + counts)] = True
        live[left[places[places > 0]]] = True
        spots = np.flatnonzero(live & kept)
    kept = (kept | (sequence == end))[:-1]
    before = np.concatenate([[0], np.cumsum(kept)])
    return sequence[:-1][kept], rules, tokens[first_rule : first_rule + len(rules)], before[starts]


def expansions(rules: np.ndarray, rule_tokens: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray]:
    """The token ids of all symbols one after another, and where each symbol's ids end."""
    sizes = np.concatenate([np.ones(first_rule, dtype=np.int64), rule_tokens])
    ends = np.concatenate([[0], np.cumsum(sizes)])
    flat = np.zeros(ends[-1], dtype=np.uint32)
    flat[:first_rule] = np.arange(first_rule)
    newest = np.maximum.accumulate(rules.max(axis=1, initial=0))
    known = first_rule
    while known < len(sizes):
        # All next rules whose symbols are expanded already.
        stop = first_rule + int(np.searchsorted(newest, known))
        parts = rules[known - first_rule : stop - first_rule].ravel().astype(np.int64)
        flat[ends[known] : ends[stop]] = gathered(flat, ends[parts], ends[parts + 1])
        known = stop
    return flat, ends


def decode(shard: pd.Series, document: int | None = None) -> np.ndarray:
    """Token ids of a shard, or of one of its documents only."""
    first_rule = int(shard["first_rule"])
    rules = np.frombuffer(shard["rules"], dtype="<u2").reshape(-1, 2)
    flat, ends = expansions(rules, np.frombuffer(shard["rule_tokens"], dtype="<u4").astype(np.int64), first_rule)
    sequence = np.frombuffer(shard["sequence"], dtype="<u2").astype(np.int64)
    if document is not None:
        stops = [*shard["doc_positions"], len(sequence)]
        sequence = sequence[stops[document] : stops[document + 1]]
    return gathered(flat, ends[sequence], ends[sequence + 1])


def in_shards(docs: list, ids: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Cut whole documents into runs of about equal size, of ``SHARD_TOKENS`` ids or somewhat more."""
    stops = np.cumsum(sizes)
    number = max(1, len(ids) // SHARD_TOKENS)
    inner = np.searchsorted(stops, np.arange(1, number) * len(ids) // number) + 1
    first = begin = 0
    for last in np.unique([*inner, len(docs)]).tolist():
        yield docs[first:last], ids[begin : stops[last - 1]], sizes[first:last]
        first, begin = last, stops[last - 1]


def write_tokens(
    df: DataFrame, path: str, tokenizer_file: str, end: int = 1, key: str = "doc_id", text: str = "text"
) -> None:
    """Tokenise all rows in ascending ``key`` order and write the shards to ``path`` as Parquet.

    A null text has only the ``end`` id, which follows every text.  Null
    keys come first; rows that repeat a key follow each other.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    first_rule = Tokenizer.from_str(definition).get_vocab_size(with_added_tokens=True)
    if first_rule >= SYMBOLS:
        raise ValueError(f"the vocabulary has {first_rule} ids; shards hold fewer than {SYMBOLS}")
    ordered = (
        df.select(
            F.col(key).cast("long").alias("key"),
            F.coalesce(F.col(text).cast("string").cast("binary"), F.lit(b"")).alias("text"),
        )
        .repartitionByRange("key")
        .sortWithinPartitions("key", "text")
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = WordTokenizer(definition)  # its words go with the task
        number = start = held = 0
        docs, parts, counts = [], [], []

        def shard(docs: list, ids: np.ndarray, sizes: np.ndarray) -> pd.DataFrame:
            sequence, rules, rule_tokens, places = compress(ids, np.cumsum(sizes) - sizes, end, first_rule)
            return pd.DataFrame(
                {
                    "part": [TaskContext.get().partitionId()],
                    "shard": [number],
                    "part_start": [start],
                    "n_tokens": [len(ids)],
                    "docs": [docs],
                    "doc_tokens": [sizes],
                    "doc_positions": [places],
                    "first_rule": [first_rule],
                    "rules": [rules.astype("<u2").tobytes()],
                    "rule_tokens": [rule_tokens.astype("<u4").tobytes()],
                    "sequence": [sequence.astype("<u2").tobytes()],
                }
            )

        for batch in batches:
            keys = [None if pd.isna(k) else int(k) for k in batch["key"]]
            for some, texts in in_chunks(keys, batch["text"].tolist()):
                ids, sizes = coder.encode(texts, end)
                docs += some
                parts.append(ids)
                counts.append(sizes)
                held += len(ids)
                if held >= SHARD_TOKENS:
                    for few in in_shards(docs, np.concatenate(parts), np.concatenate(counts)):
                        yield shard(*few)
                        number, start = number + 1, start + len(few[1])
                    held = 0
                    docs, parts, counts = [], [], []
        if docs:
            yield shard(docs, np.concatenate(parts), np.concatenate(counts))

    ordered.mapInPandas(write, SHARDS).write.parquet(path)


def read_tokens(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Decode the shards: ``key``, ``start`` (ids of all documents before it) and ``ids`` of each document.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    shards = spark.read.schema(SHARDS).parquet(path)
    # One row per written partition, so the running total is small at any size.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    offsets = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                ids, stops = decode(row).astype("<u4").tobytes(), np.cumsum(row["doc_tokens"])
                yield pd.DataFrame(
                    {
                        "key": pd.array([None if pd.isna(d) else int(d) for d in row["docs"]], dtype="Int64"),
                        "start": int(row["offset"] + row["part_start"]) + stops - row["doc_tokens"],
                        "ids": [ids[4 * (stop - size) : 4 * stop] for stop, size in zip(stops, row["doc_tokens"])],
                    }
                )

    decoded = shards.join(F.broadcast(offsets), "part").mapInPandas(read, "key long, start long, ids binary")
    return decoded.withColumnRenamed("key", key)


def word_tokenizer_file() -> str:
    """The word-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
