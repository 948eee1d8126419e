"""A Parquet layer with one row per key, kept current by appended drops.

A merge writes the best rows of its own drop to a new folder and adds that
folder to the layer's list of parts; stored files are never touched, however
scattered the keys are.  A read keeps the best row per key over all parts.
That choice is a total order, so a drop may be merged twice or late without
changing the result.  Once the drops hold as many rows as the first part,
all parts are compacted into one, so every row is rewritten only a few times.

A layer written whole, as one plain Parquet folder, is a layer of one part;
jobs that replace a layer and jobs that merge into it can share it.  Folders
that compaction leaves behind stay on disk.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.cleaning import dedupe_by_key
from strata.sources.layers import path_exists, read_layer, write_layer


class Marker:
    """A small text that survives a stop at any point, kept as numbered versions in a folder.

    A version is written beside the others and then renamed to its number.
    Nothing is ever overwritten, so a write that is cut short leaves the
    version before it in force.  There is one writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _open(self):
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return folder.getFileSystem(self.spark._jsc.hadoopConfiguration()), folder

    def _versions(self) -> list[int]:
        fs, folder = self._open()
        names = [file.getPath().getName() for file in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(int(name) for name in names if name.isdigit())

    def read(self) -> str:
        """The newest text, empty before the first one."""
        versions = self._versions()
        if not versions:
            return ""
        fs, folder = self._open()
        stream = fs.open(self.spark._jvm.org.apache.hadoop.fs.Path(folder, str(versions[-1])))
        try:
            return self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").strip()
        finally:
            stream.close()

    def write(self, text: str) -> None:
        fs, folder = self._open()
        unfinished = self.spark._jvm.org.apache.hadoop.fs.Path(folder, f"{uuid.uuid4().hex}.unfinished")
        out = fs.create(unfinished, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        self._publish(unfinished, max(self._versions(), default=0) + 1)

    def _publish(self, unfinished, version: int) -> None:
        fs, folder = self._open()
        if not fs.rename(unfinished, self.spark._jvm.org.apache.hadoop.fs.Path(folder, str(version))):
            raise OSError(f"could not publish version {version} of {self.path}")


class KeyedLayer:
    """One row per ``key``: the first under ``ordering(rows)`` of all rows merged so far."""

    def __init__(
        self, spark: SparkSession, path: str, key: str, ordering: Callable[[DataFrame], Sequence[Column]]
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.ordering = ordering
        self.listed = Marker(spark, f"{self.path}_parts")

    def parts(self) -> list[dict]:
        """Folders and row counts of the layer's parts, the compacted one first; a plain folder comes uncounted."""
        text = self.listed.read()
        if text:
            return json.loads(text)
        if not path_exists(self.spark, self.path):
            return []
        return [{"folder": self.path}]

    def read(self, keys: DataFrame | None = None) -> DataFrame | None:
        """The current rows, those of ``keys`` only if given; None before the first merge."""
        parts = self.parts()
        if not parts:
            return None
        first, *drops = [part["folder"] for part in parts]
        rows = read_layer(self.spark, first)
        if drops:
            rows = rows.unionByName(self.spark.read.parquet(*drops), allowMissingColumns=True)
        if keys is not None:
            # Stored files are sorted by key, so their readers skip what lies outside the range.
            low, high = keys.agg(F.min(self.key), F.max(self.key)).first()
            rows = rows.where(F.col(self.key).between(low, high)).join(keys, self.key, "left_semi")
        return self.best(rows) if drops else rows

    def best(self, rows: DataFrame) -> DataFrame:
        return dedupe_by_key(rows, self.key, self.ordering(rows))

    def stage(self, rows: DataFrame) -> dict:
        """Write the best rows of a drop as a part that the layer does not list yet."""
        folder = f"{self.path}_drops/{uuid.uuid4().hex}"
        return {"folder": folder, "rows": write_layer(self.best(rows), folder)}

    def commit(self, part: dict) -> None:
        """Add a staged part to the layer; adding it again changes nothing."""
        parts = self.parts()
        if part not in parts:
            self.listed.write(json.dumps([*parts, part]))

    def merge(self, rows: DataFrame) -> None:
        """Merge a drop into the layer."""
        self.commit(self.stage(rows))
        self.compact_if_due()

    def compact_if_due(self) -> None:
        """Compact the parts once the drops hold as many rows as the first part."""
        first, *drops = self.parts()
        if not drops:
            return
        size = first["rows"] if "rows" in first else read_layer(self.spark, first["folder"]).count()
        if sum(part["rows"] for part in drops) >= size:
            folder = f"{self.path}_drops/{uuid.uuid4().hex}"
            rows = write_layer(self.read(), folder)
            self.listed.write(json.dumps([{"folder": folder, "rows": rows}]))

    def replace(self, rows: DataFrame) -> int:
        """Replace the layer by ``rows``, one per key; returns their number."""
        written = write_layer(rows, self.path)
        self.listed.write("")
        return written
