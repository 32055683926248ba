"""Where jobs write their tables, and how a new table version is published.

Parquet tables cannot be overwritten while they are being read, so every job
writes a new version folder and readers pick the latest published one:

    <root>/<table>/run=<load time>-<run id>/attempt=<uuid>/

An attempt is written completely first (Spark's commit writes ``_SUCCESS``),
checked, and then published by creating an empty ``_PUBLISHED`` marker file,
which is atomic: an attempt that stopped halfway, or failed its checks, has no
marker and is never read. A rerun of the same run finds the published attempt
and does not write the table again.

Intermediate results that several outputs share are written once as staging
tables in the session's checkpoint folder (``stage``), which also cuts their
lineage so a lost executor does not force a recomputation from the raw bodies.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.session import checkpoint_dir, warehouse_dir


PUBLISHED = "_PUBLISHED"
#: A session that hasn't renewed its place at a lock for so long has ended.
LOCK_SECONDS = 30


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def changed_at(spark: SparkSession, path: str) -> int:
    """When files or folders were last added to a folder or removed from it, in milliseconds."""
    fs, p = _fs(spark, path)
    return fs.getFileStatus(p).getModificationTime()


def list_folders(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def _queue(fs, folder) -> list[tuple[int, str]]:
    """The numbers that sessions drew for a lock, the holder's first."""
    files = [(f.getPath().getName(), f.getModificationTime() / 1000) for f in fs.listStatus(folder)]
    return sorted((int(name.split("-")[0]), name) for name, renewed in files if time.time() - renewed < LOCK_SECONDS)


@contextmanager
def locked(spark: SparkSession, path: str) -> Iterator[None]:
    """Run the block while no other session runs one with the same folder ``path``.

    Each session draws a number, as a file in that folder, and waits until the lower ones are gone. It renews its
    file while it is there, so one left by a session that ended early holds nobody up for long.
    """
    fs, folder = _fs(spark, path)
    fs.mkdirs(folder)
    number = max((n for n, _ in _queue(fs, folder)), default=0) + 1
    name = f"{number}-{uuid.uuid4().hex}"
    _, mine = _fs(spark, f"{path}/{name}")
    fs.create(mine).close()
    done = threading.Event()

    def renew() -> None:
        while not done.wait(LOCK_SECONDS / 6):
            fs.setTimes(mine, int(time.time() * 1000), -1)

    renewing = threading.Thread(target=renew, daemon=True)
    renewing.start()
    try:
        time.sleep(0.05)  # sessions that draw at the same moment see each other's files after it
        while _queue(fs, folder)[:1] not in ([], [(number, name)]):
            time.sleep(0.2)
        yield
    finally:
        done.set()
        renewing.join()
        fs.delete(mine, False)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet staging table in the checkpoint folder and read it back."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/staging/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def stored_bytes(df: DataFrame) -> int:
    """Bytes of the files a file-backed DataFrame reads (its size as stored)."""
    total = 0
    for f in df.inputFiles():
        fs, p = _fs(df.sparkSession, f)
        total += fs.getFileStatus(p).getLen()
    return total


def input_version(*tables: DataFrame) -> str:
    """A short text that changes when a file of these file-backed tables is added, removed or rewritten.

    Only file names, sizes and times are read, and they are reduced in Spark.
    """
    m = "_metadata.file_"
    parts = []
    for df in tables:
        files = df.select(F.xxhash64(f"{m}path", f"{m}size", f"{m}modification_time").alias("h")).distinct()
        parts.append(tuple(files.agg(F.count("h"), F.bit_xor("h")).first()))
    return hashlib.md5(repr(parts).encode()).hexdigest()[:16]


def run_key(run_id: str, loaded_at: dt.datetime) -> str:
    return f"{loaded_at.strftime('%Y%m%dT%H%M%S%f')}-{run_id}"


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{warehouse_dir(spark)}/lakeledger/{uuid.uuid4().hex}").rstrip("/")

    @classmethod
    def lasting(cls, spark: SparkSession, folder: str) -> TableStore:
        """The store that every load from ``folder`` shares, so that each builds on the ones before."""
        name = hashlib.md5(folder.rstrip("/").encode()).hexdigest()[:16]
        return cls(spark, f"{warehouse_dir(spark)}/lakeledger/{name}")

    def _published(self, table: str, run: str) -> str | None:
        base = f"{self.root}/{table}/run={run}"
        for attempt in list_folders(self.spark, base):
            path = f"{base}/{attempt}"
            if path_exists(self.spark, f"{path}/{PUBLISHED}"):
                return path
        return None

    def is_published(self, table: str, run: str) -> bool:
        return self._published(table, run) is not None

    def published(self, table: str, run: str) -> DataFrame:
        return self.spark.read.parquet(self._published(table, run))

    def write_attempt(self, table: str, run: str, df: DataFrame) -> str:
        """Write ``df`` as a new, not yet published attempt; returns its folder."""
        path = f"{self.root}/{table}/run={run}/attempt={uuid.uuid4().hex}"
        df.write.parquet(path)
        return path

    def mark_published(self, path: str) -> None:
        fs, p = _fs(self.spark, f"{path}/{PUBLISHED}")
        fs.createNewFile(p)

    def publish(self, table: str, run: str, df: DataFrame) -> DataFrame:
        """Write and publish ``df`` as the version of ``table`` for ``run`` unless already published.

        ``df`` is only computed when it has to be written.
        """
        path = self._published(table, run)
        if path is None:
            path = self.write_attempt(table, run, df)
            self.mark_published(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def append(self, table: str, df: DataFrame) -> str:
        """Append ``df`` to an append-only table; returns the table folder."""
        path = f"{self.root}/{table}"
        df.write.mode("append").parquet(path)
        return path

    def latest_run(self, table: str) -> str | None:
        """The newest run key under which ``table`` is published, or None."""
        runs = [r[len("run="):] for r in list_folders(self.spark, f"{self.root}/{table}") if r.startswith("run=")]
        for r in reversed(runs):
            if self._published(table, r) is not None:
                return r
        return None

    def current(self, table: str) -> DataFrame | None:
        """The version of ``table`` that was published last, or None when there is none."""
        runs = [r for r in list_folders(self.spark, f"{self.root}/{table}") if r.startswith("run=")]
        paths = [p for p in (self._published(table, r[len("run="):]) for r in runs) if p is not None]
        return self.spark.read.parquet(max(paths, key=self._published_at)) if paths else None

    def _published_at(self, path: str) -> tuple[int, str]:
        fs, p = _fs(self.spark, f"{path}/{PUBLISHED}")
        return fs.getFileStatus(p).getModificationTime(), path
