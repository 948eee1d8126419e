"""Ready-made queries: each runs one operator over its whole table in ``tables_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontamination import find_contained_items
from strata.llm.language_id import (
    declared_language,
    fit_languages,
    fuse_evidence,
    host_name,
    text_evidence,
)
from strata.llm.line_dedup import drop_common_lines
from strata.llm.lm_scoring import score_texts
from strata.llm.mixing import mix_sources
from strata.llm.near_dedup import near_duplicate_classes
from strata.llm.quality_ranking import rank_quality
from strata.llm.quality_rules import judge_quality
from strata.llm.simhash import simhash_components
from strata.llm.texts import fold
from strata.llm.token_output import read_tokens, word_tokenizer_file, write_tokens
from strata.llm.toxicity import predict_toxicity
from strata.sources.tables import read_table
from strata.workspace import run_folder


def voted_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep or drop each document by the posterior of all quality rules, after two fixed limits."""
    judged = judge_quality(read_table(spark, tables_dir, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & F.col("good")).alias("kept"),
        "probability",
    )


def ranked_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the quality of every document; a quarter of the labels is held out for testing."""
    held_out = fold(F.col("doc_id"), 4) == 2
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scored = rank_quality(read_table(spark, tables_dir, "documents"), labels)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", F.col("accepted").cast("int").alias("predicted")
    )


def common_lines_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that at least three documents share, as a digest of each text."""
    cleaned = drop_common_lines(read_table(spark, tables_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order in which training reads the documents, small sources up to four times."""
    return mix_sources(read_table(spark, tables_dir, "documents"), max_repeats=4.0)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain at least four fifths of a benchmark item."""
    return find_contained_items(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near duplicates of every document, named by its smallest id."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"))


def fingerprint_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the component of those at most two bits apart."""
    found = simhash_components(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a bigram model; a seventh is held out from training."""
    held_out = fold(F.col("doc_id"), 7) == 2
    scores = score_texts(read_table(spark, tables_dir, "documents"), ~held_out)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as compressed token ids, read them back and list what each one holds."""
    path = f"{run_folder(spark, 'tokens')}/shards"
    write_tokens(read_table(spark, tables_dir, "documents"), path, word_tokenizer_file())
    return read_tokens(spark, path).select(
        "doc_id",
        "start",
        F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def toxicity_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of each toxicity category, and the verdict, for every document."""
    return predict_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document and every web page.

    Documents come without markup and address, so their text and the
    corpus decide; pages are judged by all evidence.  The text model is
    learned from documents whose language is known.
    """
    documents, pages = (read_table(spark, tables_dir, name) for name in ("documents", "pages"))
    names, model = fit_languages(documents)
    nothing = F.lit("")
    of_documents = text_evidence(documents, "doc_id", "text", model).select(
        "doc_id", F.lit(None).cast("long").alias("page_id"), "evidence", nothing.alias("declared"), nothing.alias("host")
    )
    signs = pages.select(
        "page_id", declared_language(F.col("html")).alias("declared"), host_name(F.col("url")).alias("host")
    )
    of_pages = (
        text_evidence(pages, "page_id", "html", model, markup=True)
        .join(signs, "page_id")
        .select(F.lit(None).cast("long").alias("doc_id"), "page_id", "evidence", "declared", "host")
    )
    fused = fuse_evidence(of_documents.unionByName(of_pages), names)
    return fused.select("doc_id", "page_id", "lang", "probability")
