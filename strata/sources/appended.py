"""A partitioned Parquet layer that grows by appends and is compacted now and then.

Many small appends leave many small files, which are slow to list and read.
Every append and every compaction writes a folder of its own,
``<layer>/layer_part=<id>/<column>=<value>/``, and a list names the folders
that readers see.  The list is replaced by an atomic rename: readers see a
compacted partition whole or not at all, and a stop at any point leaves
every row readable exactly once.  Folders that a compaction replaces stay
on disk for readers that still use them.  There is one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.keyed import Marker

FILE_BYTES = 128 << 20
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
PART = "layer_part"


def _in_groups(partitions: list, files: int) -> Iterator[list]:
    """Consecutive partitions that together need about ``files`` files."""
    group, held = [], 0
    for partition in partitions:
        if group and held + partition["needed"] > files:
            yield group
            group, held = [], 0
        group.append(partition)
        held += partition["needed"]
    if group:
        yield group


class AppendedLayer:
    """Rows in one folder per value of ``column``, which holds dates, whole numbers or plain words."""

    def __init__(self, spark: SparkSession, path: str, column: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.column = column
        self.listed = Marker(spark, f"{self.path}_parts")

    def _list(self) -> dict:
        """``schema`` of the rows and the ``folders`` in force: whole parts, or single partitions of them."""
        return json.loads(self.listed.read() or '{"schema": null, "folders": []}')

    def _write(self, rows: DataFrame, kind: str) -> str:
        part = f"{PART}={kind}-{uuid.uuid4().hex}"
        rows.write.partitionBy(self.column).parquet(f"{self.path}/{part}")
        return part

    def append(self, rows: DataFrame) -> None:
        """Add ``rows``, which have the columns of all earlier appends."""
        now = self._list()
        if now["schema"]:
            declared = T.StructType.fromJson(now["schema"])
            if [(f.name, f.dataType) for f in rows.schema] != [(f.name, f.dataType) for f in declared]:
                raise ValueError(f"rows to append have other columns than {self.path}")
        schema = now["schema"] or json.loads(rows.schema.json())
        self.listed.write(json.dumps({"schema": schema, "folders": [*now["folders"], self._write(rows, "appended")]}))

    def _load(self, kind: str, now: dict) -> DataFrame:
        parts = sorted({folder.split("/")[0] for folder in now["folders"]})
        reader = self.spark.read.format(kind).option("basePath", self.path).option("pathGlobFilter", "*.parquet")
        if kind == "parquet":
            reader = reader.schema(T.StructType.fromJson(now["schema"]))
        return reader.load([f"{self.path}/{part}" for part in parts])

    def _in_force(self, now: dict, part: Column, value: Column) -> Column:
        whole = [folder for folder in now["folders"] if "/" not in folder]
        single = [folder for folder in now["folders"] if "/" in folder]
        return part.isin(whole) | F.concat(part, F.lit(f"/{self.column}="), value).isin(single)

    def _rows(self, now: dict) -> DataFrame:
        part = F.concat(F.lit(f"{PART}="), F.col(PART))
        # The filter is on partition columns alone, so replaced folders are not read.
        return self._load("parquet", now).where(self._in_force(now, part, self._value()))

    def _value(self) -> Column:
        return F.coalesce(F.col(self.column).cast("string"), F.lit(NULL_FOLDER))

    def read(self) -> DataFrame:
        """All rows, each once; filters on the partition column skip the other folders."""
        now = self._list()
        if not now["schema"]:
            raise FileNotFoundError(f"nothing was appended to {self.path}")
        return self._rows(now).select([field["name"] for field in now["schema"]["fields"]])

    def files(self) -> DataFrame:
        """The files that readers see: ``value`` (as in the partition's folder name), ``part`` and ``bytes``."""
        now = self._list()
        # Only names and sizes are selected, so no file is opened.
        found = self._load("binaryFile", now).select(
            F.regexp_extract("path", f"/{self.column}=([^/]*)/[^/]*$", 1).alias("value"),
            F.regexp_extract("path", f"/({PART}=[^/]*)/", 1).alias("part"),
            F.col("length").alias("bytes"),
        )
        return found.where(self._in_force(now, F.col("part"), F.col("value")))

    def partition_sizes(self) -> DataFrame:
        """``row_count`` and ``file_count`` of each partition."""
        path = F.col("_metadata.file_path").alias("__path")
        per_file = self._rows(self._list()).select(self.column, path).groupBy(self.column, "__path").count()
        return per_file.groupBy(self.column).agg(
            F.sum("count").alias("row_count"), F.count(F.lit(1)).alias("file_count")
        )

    def compact(self, file_bytes: int = FILE_BYTES, job_files: int = 2000) -> int:
        """Rewrite partitions that hold more files than their size needs; returns how many were rewritten.

        A partition gets as few files as keep each near ``file_bytes``.  It
        is then left alone until more is appended to it.  Partitions are
        rewritten and published in groups of about ``job_files`` new files,
        so a stop loses one group's work at most.
        """
        now = self._list()
        if not now["folders"]:
            return 0
        # One row per partition; the list itself may have as many.
        partitions = (
            self.files()
            .groupBy("value")
            .agg(
                F.count(F.lit(1)).alias("files"),
                F.greatest(F.ceil(F.sum("bytes") / file_bytes), F.lit(1)).cast("int").alias("needed"),
                F.collect_set("part").alias("parts"),
            )
            .orderBy("value")
            .collect()
        )
        held = defaultdict(list)
        for partition in partitions:
            for part in partition["parts"]:
                held[part].append(partition["value"])
        crowded = [
            p
            for p in partitions
            if p["files"] > p["needed"]
            and not (len(p["parts"]) == 1 and p["parts"][0].startswith(f"{PART}=compacted-"))
        ]
        for group in _in_groups(crowded, job_files):
            new = self._write(self._dealt_out(group, now), "compacted")
            rewritten = {p["value"] for p in group}
            held[new] = sorted(rewritten)
            folders = [new]
            for folder in now["folders"]:
                part, _, single = folder.partition("/")
                values = [single.partition("=")[2]] if single else held[part]
                left = [value for value in values if value not in rewritten]
                folders += [folder] if len(left) == len(values) else [f"{part}/{self.column}={v}" for v in left]
            now = {"schema": now["schema"], "folders": folders}
            self.listed.write(json.dumps(now))
        return len(crowded)

    def _dealt_out(self, group: list, now: dict) -> DataFrame:
        """The rows of some partitions, with one task for each new file."""
        plan, total = [], 0
        for partition in group:
            plan.append((partition["value"], total, partition["needed"]))
            total += partition["needed"]
        names = [field["name"] for field in now["schema"]["fields"]]
        # A row's place in its old file decides, so a repeated task deals its rows out the same way.
        place = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("__place")
        rows = self._rows(now).where(self._value().isin([value for value, _, _ in plan]))
        targets = self.spark.createDataFrame(plan, "__value string, __first int, __needed int")
        file = (F.col("__first") + F.pmod("__place", "__needed")).cast("int")
        return (
            rows.select(*names, self._value().alias("__value"), place)
            .join(F.broadcast(targets), "__value")  # at most one row per new file of the group
            .repartitionById(total, file)
            .select(names)
        )
