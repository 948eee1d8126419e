"""Counts over one text that quality operators decide by."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

import pandas as pd
from pyspark.sql import DataFrame

from strata.llm.texts import per_text

SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"

COUNTS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_bytes",
    "n_capitals",
    "n_digits",
    "n_exclamations",
    "n_symbol_words",
]


def _count(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    starts = [i for i, window in enumerate(windows) if seen[window] > 1]
    # Each window covers three words, less what it shares with the one before.
    return 3 + sum(min(3, b - a) for a, b in pairwise(starts))


def text_counts(text: bytes) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    joined = b"".join(words)
    return (
        len(words),
        len(joined.decode("utf-8", "replace")),
        _count(text, SYMBOLS),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(set(words)),
        len(joined),
        _count(text, CAPITALS),
        _count(text, DIGITS),
        text.count(b"!"),
        sum(1 for word in words if not word.strip(SYMBOLS)),
    )


def text_stats(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: the key and the counts of its whole text (a null text counts as empty)."""

    def count(keys: list, texts: list[bytes]) -> pd.DataFrame:
        out = pd.DataFrame([text_counts(t) for t in texts], columns=COUNTS, dtype="int64")
        out.insert(0, "key", pd.array(keys, dtype="Int64"))
        return out

    schema = "key long, " + ", ".join(f"{name} long" for name in COUNTS)
    return per_text(df, key, text, count, schema).withColumnRenamed("key", key)
