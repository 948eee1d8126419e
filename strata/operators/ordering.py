"""Gap-free positions over a global ordering without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.workspace import shared_folder


def add_positions(df: DataFrame, ordering: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = 1..n following ``ordering`` (which should be total).

    A global ``row_number()`` window would move every row into one task.
    Instead the rows are range-partitioned and sorted in parallel, each
    row gets its partition index and offset inside the partition, and a
    table of per-partition counts (one row per partition, so bounded by
    the partition count rather than the data) turns those into global
    positions through a broadcast join.  The sorted rows are checkpointed
    once so that both uses see the same partitioning.
    """
    shared_folder(df.sparkSession)  # the checkpoint goes to the shared folder
    cols = df.columns
    sorted_df = (
        df.orderBy(*ordering)
        .withColumn("__row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    with_part = sorted_df.withColumns(
        {
            "__part": F.shiftright(F.col("__row_id"), 33),
            "__offset": F.col("__row_id").bitwiseAND(F.lit((1 << 33) - 1)),
        }
    )
    counts = with_part.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    starts = counts.withColumn(
        "__start",
        F.coalesce(
            F.sum("__n").over(
                Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("__part", "__start")
    return with_part.join(F.broadcast(starts), "__part").select(
        *cols, (F.col("__start") + F.col("__offset") + 1).alias(name)
    )
