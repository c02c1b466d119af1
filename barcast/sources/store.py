"""Versioned table snapshots in a shared folder, published only after every staged write completes.

Layout under the store root::

    <root>/<table>/run=<run_id>/part-*.parquet    one immutable snapshot per run
    <root>/_published/part-*.parquet              append-only log of (table, run_id, published_at)

A job stages all of its snapshots first and then appends one log row per table
in a single write, so readers never see a half-finished refresh.  Nothing is
overwritten in place, so a plan never rewrites files that it is reading, and a
task retried after an executor loss rewrites only its own staged files.

A table can also be kept by month (see ``barcast.sources.monthly``).  Its snapshot is then a
short list of the files that hold each month, and ``read`` returns the rows of those files.

The store root defaults to ``<spark.checkpoint.dir>/barcast-store``: the shared
folder the cluster names for lineage cuts.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.sources import monthly

STORE_CONF = "spark.barcast.store"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, from ``spark.checkpoint.dir`` or as already set."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if not current and not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    if not current:
        sc.setCheckpointDir(configured)
    return configured or current


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder (of part files) on the file system that holds it."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(hadoop).isDirectory()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (survives executor loss)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_id() -> str:
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


class Store:
    """Snapshots of named tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        if root is None:
            root = spark.conf.get(STORE_CONF, None) or checkpoint_dir(spark).rstrip("/") + "/barcast-store"
        self.root = root.rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, source: str, store: "Store | None" = None) -> "Store":
        """The given store, or the default one with its own folder per source folder of tables."""
        if store is not None:
            return store
        base = cls(spark)
        tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
        return cls(spark, f"{base.root}/src-{tag}")

    def path(self, table: str, run_id: str) -> str:
        return f"{self.root}/{table}/run={run_id}"

    def stage(self, table: str, df: DataFrame, run_id: str, partition_by: list[str] | None = None,
              options: dict[str, str] | None = None) -> str:
        """Write a snapshot that nobody reads until it is published; returns its path."""
        path = self.path(table, run_id)
        writer = df.write.mode("overwrite").options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def stage_and_read(self, table: str, df: DataFrame, run_id: str) -> DataFrame:
        """Stage ``df`` and continue from the written copy, so later steps never recompute it."""
        self.stage(table, df, run_id)
        return self.spark.read.parquet(self.path(table, run_id))

    def publish(self, run_id: str, tables: list[str]) -> None:
        """Make staged snapshots current, all in one append to the publish log."""
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        rows = [(t, run_id, now) for t in tables]
        log = self.spark.createDataFrame(rows, "table string, run_id string, published_at timestamp")
        log.coalesce(1).write.mode("append").parquet(f"{self.root}/_published")

    def current_run(self, table: str) -> str | None:
        log = read_if_written(self.spark, f"{self.root}/_published")
        if log is None:
            return None
        row = (log.where(F.col("table") == table)
               .agg(F.max_by("run_id", F.struct("published_at", "run_id")).alias("r")).first())
        return row["r"] if row else None

    def read(self, table: str, run_id: str | None = None) -> DataFrame:
        run_id = run_id or self.current_run(table)
        if run_id is None:
            raise FileNotFoundError(f"no published snapshot of {table} in {self.root}")
        snapshot = self.spark.read.parquet(self.path(table, run_id))
        return monthly.read_months(snapshot) if monthly.is_month_list(snapshot) else snapshot

    def runs(self, table: str) -> list[str]:
        """All published runs of ``table``, oldest first."""
        log = read_if_written(self.spark, f"{self.root}/_published")
        rows = [] if log is None else log.where(F.col("table") == table).select("run_id", "published_at").distinct().collect()
        return [r["run_id"] for r in sorted(rows, key=lambda r: (r["published_at"], r["run_id"]))]

    def claim(self, table: str, number: int, run_id: str) -> bool:
        """Make ``run_id`` the ``number``-th part of ``table``, unless another writer has that place already.

        The claim is a file that only one writer can create, as the file system guarantees.
        """
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/_parts/{table}/{number:08}")
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        try:
            out = files.create(path, False)
        except Py4JJavaError as error:
            if files.exists(path):
                return False
            raise error
        out.write(bytearray(run_id.encode()))
        out.close()
        return True

    def parts(self, table: str) -> list[str]:
        """The runs that hold the parts of ``table``, in order."""
        claims = self.spark.read.format("binaryFile")
        try:
            rows = claims.load(f"{self.root}/_parts/{table}").select("path", "content").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return [bytes(r["content"]).decode() for r in sorted(rows, key=lambda r: r["path"])]

    def read_all(self, table: str) -> DataFrame:
        """The rows of all published runs of ``table`` together."""
        return self.spark.read.parquet(*(self.path(table, run_id) for run_id in self.runs(table)))

    def write_and_publish(self, tables: dict[str, DataFrame], partition_by: dict | None = None,
                          run_id: str | None = None, options: dict[str, str] | None = None) -> dict[str, DataFrame]:
        """Stage every table, with ``options`` of the Parquet writer, then publish them together; returns the snapshots read back."""
        run_id = run_id or new_run_id()
        partition_by = partition_by or {}
        for name, df in tables.items():
            self.stage(name, df, run_id, partition_by.get(name), options)
        self.publish(run_id, list(tables))
        return {name: self.read(name, run_id) for name in tables}
