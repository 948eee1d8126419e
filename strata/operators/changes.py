"""Current state from an at-least-once change feed (inserts, updates, deletes)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.merge import merge_latest


def change_ordering(changed_at: str = "changed_at", change_id: str = "change_id"):
    """Latest change first; equal times go to the higher change id."""
    return [F.col(changed_at).desc(), F.col(change_id).desc()]


def latest_changes(
    changes: DataFrame, key: str = "order_id", state: DataFrame | None = None
) -> DataFrame:
    """The newest event per key, deletes included as tombstones.

    Repeated deliveries of one event are identical rows and collapse; an
    event older than the stored one never replaces it, so late arrivals
    and replays are harmless.  Keeping tombstones lets a later, older
    update arrive without bringing a deleted order back."""
    return merge_latest(state, changes, key, change_ordering())


def current_state(latest: DataFrame, columns: Sequence[str], op: str = "op", delete: str = "delete") -> DataFrame:
    """Live rows of a latest-event table: tombstones dropped, ``columns`` kept."""
    return latest.where(F.col(op) != F.lit(delete)).select(*columns)


def versions(
    changes: DataFrame,
    columns: Sequence[str],
    key: str = "order_id",
    changed_at: str = "changed_at",
    change_id: str = "change_id",
    op: str = "op",
    delete: str = "delete",
) -> DataFrame:
    """Every state a key has had: ``key``, ``version``, ``valid_from``, ``valid_to`` and ``columns``.

    Of events at the same time only the one with the highest change id
    counts.  A state lasts from its event (inclusive) to the key's next one
    (exclusive), which may be a delete; the present state has no end.
    Versions count from 1.  All steps share one shuffle and one sort.
    """
    history = Window.partitionBy(key).orderBy(changed_at, change_id)
    events = changes.withColumn("valid_to", F.lead(changed_at).over(history))
    # Repeated and outdone events are followed by one of the same time.
    events = events.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col(changed_at)))
    states = events.where(F.col(op) != F.lit(delete)).withColumn("version", F.row_number().over(history))
    return states.select(key, "version", F.col(changed_at).alias("valid_from"), "valid_to", *columns)
