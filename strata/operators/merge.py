"""Keyed merges: keep the best row per key across a stored state and new rows.

A merge is "union, then keep one row per key under an ordering".  Because
that choice is a total order, merging is associative, commutative and
idempotent: merging batches in any grouping or order, or merging a batch
twice, gives the same state.  Batch jobs, backfills and streaming
micro-batches all use the same operator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.cleaning import dedupe_by_key


def merge_latest(state: DataFrame | None, updates: DataFrame, key: str, ordering: Sequence[Column]) -> DataFrame:
    """The merged state: one row per ``key``, the first under ``ordering``
    among the stored row and the new ones."""
    combined = updates if state is None else state.unionByName(updates)
    return dedupe_by_key(combined, key, ordering)
