"""Language identification that weighs all evidence of a web page.

Text alone misleads on short or mixed pages.  Four pieces of evidence are
combined by Bayes' rule: the likelihood of the text under a byte-trigram
model of each language, the language that the markup declares, the suffix
of the host name, and a prior from the other pages of the host.  How far a
declaration or a suffix can be trusted is counted over the corpus.  A host
with few pages leans on its site (the last two parts of the name), and that
on the whole corpus.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.texts import per_text, stored

CELLS = 1 << 15
HIDDEN = re.compile(rb"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.DOTALL | re.IGNORECASE)


def trigram_cells(text: bytes) -> np.ndarray:
    """Cell number of every byte trigram of the text (A-Z in lower case)."""
    b = np.frombuffer(text.lower(), dtype=np.uint8).astype(np.uint32)
    mixed = (b[:-2] * 65536 + b[1:-1] * 256 + b[2:]) * np.uint32(2654435761)
    return (mixed >> np.uint32(17)).astype(np.int64)


def fit_languages(
    df: DataFrame, lang: str = "lang", key: str = "doc_id", text: str = "text", max_texts: int = 2000
) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probabilities of the trigram cells in each.

    Fitted on about ``max_texts`` texts of each language, chosen by a hash
    of the key.  Without any known language there is nothing to choose from.
    """
    counts = df.where(F.col(lang).isNotNull()).groupBy(lang).count().orderBy(lang).collect()
    languages = [row[0] for row in counts]
    if not languages:
        return [], np.zeros((0, CELLS))
    chosen = F.lit(False)
    for number, row in enumerate(counts):
        share = F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(1_000_000 * min(1.0, max_texts / row["count"]))
        chosen = chosen | ((F.col(lang) == row[0]) & share)
    number = F.array_position(F.array(*[F.lit(name) for name in languages]), F.col(lang)) - 1

    def count(keys: list, texts: list[bytes]) -> pd.DataFrame:
        total = np.zeros((len(languages), CELLS), dtype=np.int64)
        for own, some in zip(keys, texts):
            total[own] += np.bincount(trigram_cells(some), minlength=CELLS)
        at = np.nonzero(total)
        return pd.DataFrame({"language": at[0], "cell": at[1], "n": total[at]})

    sample = df.where(chosen).select(number.alias("number"), F.col(text).alias("text"))
    rows = per_text(sample, "number", "text", count, "language int, cell int, n long")
    rows = rows.groupBy("language", "cell").agg(F.sum("n").alias("n")).toPandas()
    table = np.full((len(languages), CELLS), 0.5)
    table[rows["language"], rows["cell"]] += rows["n"]
    return languages, np.log(table / table.sum(axis=1, keepdims=True))


def text_evidence(
    df: DataFrame, key: str, text: str, model: np.ndarray, markup: bool = False, known_trigrams: float = 50.0
) -> DataFrame:
    """(``key``, ``evidence``): log-likelihood of the text in each language.

    Neighbouring trigrams are not independent, so a text counts for at
    most ``known_trigrams`` of them.  ``markup`` skips tags, scripts and
    comments.  A null or very short text has equal likelihoods.
    """
    table = np.ascontiguousarray(model.T)

    def score(keys: list, texts: list[bytes]) -> pd.DataFrame:
        out = []
        for some in texts:
            cells = trigram_cells(HIDDEN.sub(b" ", some) if markup else some)
            total = np.bincount(cells, minlength=CELLS) @ table if len(cells) > CELLS else table[cells].sum(axis=0)
            out.append(total * (min(len(cells), known_trigrams) / max(len(cells), 1)))
        return pd.DataFrame({"key": pd.array(keys, dtype="Int64"), "evidence": out})

    return per_text(df, key, text, score, "key long, evidence array<double>").withColumnRenamed("key", key)


def declared_language(html: Column) -> Column:
    """Two-letter code in the ``lang`` attribute of the page's ``html`` element, or ''."""
    found = F.regexp_extract(F.coalesce(html, F.lit("")), r"(?i)<html[^>]*?\blang\s*=\s*[\"']?([a-z]{2})\b", 1)
    return F.lower(found)


def host_name(url: Column) -> Column:
    """Host of an address in lower case, without port; '' if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))


def _softmax(values: Column) -> Column:
    top = F.array_max(values)
    odds = F.transform(values, lambda x: F.exp(x - top))
    return F.transform(odds, lambda x: x / F.aggregate(odds, F.lit(0.0), lambda a, b: a + b))


def _totals(df: DataFrame, by: list[str], size: int) -> DataFrame:
    """Expected number of texts of each language per group, as an array ``total``."""
    sums = [F.sum(F.get("belief", F.lit(i))) for i in range(size)]
    return df.groupBy(*by).agg(F.array(*sums).alias("total"))


def fuse_evidence(df: DataFrame, languages: list[str], strength: float = 5.0) -> DataFrame:
    """Add ``lang`` and ``probability`` to rows with ``evidence``, ``declared`` and ``host`` ('' if unknown).

    A host's expected languages leave out the row itself, so a page does
    not confirm its own guess.  ``strength`` is the number of texts that a
    parent group's shares count for.  Without languages both are null.
    """
    size = len(languages)
    if not size:
        return df.select("*", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"))
    rows = stored(
        df.withColumn("belief", _softmax(F.col("evidence")))
        .withColumn("site", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1))
        .withColumn("suffix", F.regexp_extract("host", r"\.([^.]+)$", 1))
        .withColumn("number", F.monotonically_increasing_id()),
        "language-evidence",
    )
    corpus = _totals(rows, [], size).first()[0]
    corpus = [value or 0.0 for value in corpus]
    whole = sum(corpus) or 1.0
    shares = F.array(*[F.lit((value + 1) / (whole + size)) for value in corpus])
    each = F.array(*[F.lit(value) for value in corpus])

    def blended(total: Column, parent: Column) -> Column:
        """Shares of a group without the row itself, smoothed by its parent's."""
        others = F.zip_with(total, F.col("belief"), lambda t, own: F.greatest(t - own, F.lit(0.0)))
        count = F.aggregate(others, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(others, parent, lambda n, p: (n + strength * p) / (count + strength))

    def trust(total: Column) -> Column:
        """Log-likelihood of a declaration or suffix in each language, apart from a common factor."""
        known = F.zip_with(each, shares, lambda n, p: F.struct(n.alias("n"), p.alias("p")))
        return F.zip_with(total, known, lambda t, c: F.log((t + strength * c["p"]) / (c["n"] + strength)))

    for name in ("declared", "suffix", "site", "host"):
        groups = _totals(rows.where(F.col(name) != ""), [name], size)
        # Rows of no group are spread by their number, or they would all meet in one task.
        own = F.concat(F.lit("/"), F.col("number").cast("string"))
        groups = groups.select(F.col(name).alias("group"), F.col("total").alias(f"{name}_total"))
        rows = rows.withColumn("group", F.when(F.col(name) != "", F.col(name)).otherwise(own))
        rows = rows.join(groups, "group", "left").drop("group")
    nothing = F.array(*[F.lit(0.0)] * size)
    site = F.when(F.col("site_total").isNull(), shares).otherwise(blended(F.col("site_total"), shares))
    rows = rows.withColumn("site_shares", site)
    prior = F.when(F.col("host_total").isNull(), F.col("site_shares")).otherwise(
        blended(F.col("host_total"), F.col("site_shares"))
    )
    fused = F.zip_with("evidence", prior, lambda e, p: e + F.log(p))
    for name in ("declared", "suffix"):
        part = F.when(F.col(f"{name}_total").isNull(), nothing).otherwise(trust(F.col(f"{name}_total")))
        fused = F.zip_with(fused, part, lambda a, b: a + b)
    names = F.array(*[F.lit(name) for name in languages])
    return (
        rows.withColumn("posterior", _softmax(fused))
        .withColumn("probability", F.array_max("posterior"))
        .withColumn("lang", F.get(names, (F.array_position("posterior", F.col("probability")) - 1).cast("int")))
        .select(*df.columns, "lang", "probability")
    )
