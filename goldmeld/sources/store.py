"""A folder of versioned Parquet tables with atomic replacement and appends.

Plain Parquet has no MERGE or UPDATE.  Every write of a table therefore lands in
a new folder, and a small commit log (itself Parquet, one file appended per
commit) records which folders make up the table: the last replacement plus every
append after it.  Readers resolve a table through the log, so they never see a
half-written folder, and a failed write leaves the previous version in force.
Writers in the same process remember what they committed and skip the log.

A table can be laid out in parts by the hash of a key, so that a job that changes few
keys reads and replaces only their parts.  Writes made inside ``together`` take effect
at once or not at all.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_LOG = "table string, path string, op string, committed_ns bigint"


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    It is the cluster's ``spark.checkpoint.dir``.  Where that is unset, a local
    session gets a folder under the SQL warehouse, registered as the checkpoint
    folder so that ``DataFrame.checkpoint`` works.  On a cluster, whose executors may
    not share the warehouse's disk, a missing setting is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it from there, so that later steps
    neither recompute nor renumber it.  ``DataFrame.checkpoint`` would run the last stage of
    ``df`` twice, and later joins wouldn't know how small the rows are."""
    path = f"{scratch_root(df.sparkSession)}/goldmeld-rows-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_PART = "/_part="


def _replace(segments: list[str], path: str, op: str) -> list[str]:
    """The folders of a table after a commit."""
    if op == "replace":
        return [path]
    if op == "replace part":
        part = path.rpartition(_PART)[2]
        segments = [s for s in segments if s.rpartition(_PART)[2] != part]
    return [*segments, path]


class TableStore:
    """Named, versioned Parquet tables under ``root``.

    ``parts`` is the number of parts of tables that are laid out by a key; it must stay
    the same for the life of a folder.
    """

    def __init__(self, spark: SparkSession, root: str, empty: bool = False, parts: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.parts = parts
        self._held: list[tuple[str, str, str]] | None = None
        self._segments: dict[str, list[str]] = {}
        self._schemas: dict = {}
        self._empty = empty

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "run") -> "TableStore":
        """A new, empty store in the shared scratch folder."""
        return cls(spark, f"{scratch_root(spark)}/goldmeld-{label}-{uuid.uuid4().hex[:12]}", empty=True)

    @property
    def _log(self) -> str:
        return f"{self.root}/_commits"

    def part_of(self, key: str) -> Column:
        """The part that holds the rows of a key; NULL has one too."""
        return F.pmod(F.xxhash64(key), F.lit(self.parts)).cast("int")

    def _save(self, name: str, df: DataFrame, part_by: str | None, gather: bool = True) -> list[str]:
        """Write ``df`` to a new folder; return it, or its folders by part."""
        path = f"{self.root}/{name}/v-{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        if part_by is None:
            df.write.mode("errorifexists").parquet(path)
            return [path]
        rows = df.withColumn("_part", self.part_of(part_by))
        if gather:
            # Large parts are written by several tasks, small ones share a task.
            rows = rows.hint("rebalance", "_part")
        rows.write.mode("errorifexists").partitionBy("_part").parquet(path)
        files = self.spark.read.schema(rows.schema).parquet(path).inputFiles()
        found = {int(f.rpartition(_PART)[2].partition("/")[0]) for f in files if _PART in f}
        # Without rows there are no parts; an empty file keeps the schema.
        return [f"{path}{_PART}{part}" for part in sorted(found)] or self._save(name, df.limit(0), None)

    def _commit(self, name: str, paths: list[str], op: str, schema: StructType) -> None:
        segments = self.segments(name)
        for path in paths:
            segments = _replace(segments, path, op)
        records = [(name, path, op) for path in paths]
        if self._held is None:
            self._log_all(records)
        else:
            self._held += records
        self._segments[name] = segments
        self._schemas[name] = schema

    def _log_all(self, records: list[tuple[str, str, str]]) -> None:
        """Add commits to the log as one file, in their order."""
        if not records:
            return
        now = time.time_ns()
        rows = [
            F.struct(
                F.lit(name).alias("table"), F.lit(path).alias("path"), F.lit(op).alias("op"),
                F.lit(now + i).cast("long").alias("committed_ns"),
            )
            for i, (name, path, op) in enumerate(records)
        ]
        self.spark.range(1).select(F.inline(F.array(*rows))).write.mode("append").parquet(self._log)
        self._empty = False

    @contextmanager
    def together(self) -> Iterator[None]:
        """Commit all writes of the block at its end, or none of them if it fails.  A block
        inside another one is part of it."""
        if self._held is not None:
            yield
            return
        before, self._held = (dict(self._segments), dict(self._schemas)), []
        try:
            yield
            self._log_all(self._held)
        except BaseException:
            self._segments, self._schemas = before
            raise
        finally:
            self._held = None

    def write(
        self, name: str, df: DataFrame, check: Callable[[DataFrame], None] | None = None
    ) -> DataFrame:
        """Replace ``name`` with ``df`` atomically and return the new version.  ``check`` gets
        the written rows and raises an error if they must not become the table."""
        paths = self._save(name, df, None)
        if check:
            check(self.spark.read.schema(df.schema).parquet(*paths))
        self._commit(name, paths, "replace", df.schema)
        return self.read(name)

    def append(
        self, name: str, df: DataFrame, part_by: str | None = None, gather: bool = True
    ) -> DataFrame:
        """Add the rows of ``df`` to ``name``, in parts by the column ``part_by`` if given;
        return the whole table.  Without ``gather``, rows aren't shuffled to bring those of a
        part together first: each task writes its own file for every part that it holds,
        which suits rows that a table in the same parts or a join on the key delivers."""
        self._commit(name, self._save(name, df, part_by, gather), "append", df.schema)
        return self.read(name)

    def replace_parts(self, name: str, df: DataFrame, part_by: str) -> DataFrame:
        """Replace those parts of ``name`` that ``df`` has rows of; return the whole table.
        All of the table must have been written in parts."""
        paths = [path for path in self._save(name, df, part_by) if _PART in path]
        self._commit(name, paths, "replace part", df.schema)
        return self.read(name)

    def last_segment(self, name: str) -> DataFrame:
        """The rows added by the latest write or append of ``name``."""
        segments = self.segments(name)
        last = segments[-1].partition(_PART)[0]
        return self._reader(name).parquet(*[s for s in segments if s.partition(_PART)[0] == last])

    def segments(self, name: str) -> list[str]:
        """Folders that currently make up ``name`` (empty if it was never written)."""
        if name in self._segments:
            return list(self._segments[name])
        if self._empty:
            return []
        try:
            log = self.spark.read.schema(_LOG).parquet(self._log).where(F.col("table") == name)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return []
            raise
        segments = []
        for row in log.orderBy("committed_ns").select("path", "op").collect():
            segments = _replace(segments, row["path"], row["op"])
        self._segments[name] = segments
        return list(segments)

    def read(self, name: str, parts: Iterable[int] | None = None) -> DataFrame | None:
        """The current contents of ``name``, or None if it was never written.  With
        ``parts``, folders of other parts are left out."""
        return self.read_segments(name, self.segments(name), parts)

    def read_segments(
        self, name: str, segments: list[str], parts: Iterable[int] | None = None
    ) -> DataFrame | None:
        """The rows of some folders of ``name``, or None if there are none."""
        if parts is not None:
            wanted = {f"{part}" for part in parts}
            segments = [s for s in segments if _PART not in s or s.rpartition(_PART)[2] in wanted]
        return self._reader(name).parquet(*segments) if segments else None

    def _reader(self, name: str):
        schema = self._schemas.get(name)
        return self.spark.read.schema(schema) if schema is not None else self.spark.read

    def exists(self, name: str) -> bool:
        return bool(self.segments(name))
