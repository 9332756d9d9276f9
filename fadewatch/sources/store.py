"""Stored tables: where jobs write results that later jobs read.

Tables live under one root folder, taken from the session setting
``spark.fadewatch.store.dir`` or else the SQL warehouse folder.  Results
derived from different input folders are kept apart by a short scope name
derived from the input folder's path, the state of its files and the settings,
so that results follow their input.
"""

from __future__ import annotations

import hashlib
import json
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fadewatch.config import DEFAULTS, SOURCE_TABLES, Settings

STORE_CONF = "spark.fadewatch.store.dir"
#: File of a complete version that holds its columns, so that a table without rows can be read too.
SCHEMA_FILE = "_schema.json"


class MissingTableError(RuntimeError):
    """A job needs a table that its producing job has not stored yet."""


def _root(spark: SparkSession) -> str:
    # A path without a remote scheme may still be shared, as a mounted folder is, so it isn't refused here.
    return (spark.conf.get(STORE_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


_CODE_VERSION: list[str] = []


def code_version() -> str:
    """Digest of this package's source, so stored intermediate results are
    never reused by a different version of the code that derives them."""
    if not _CODE_VERSION:
        root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        h = hashlib.sha1()
        for folder, _, files in sorted(os.walk(root)):
            for f in sorted(files):
                if f.endswith((".py", ".sql")):
                    with open(os.path.join(folder, f), "rb") as fh:
                        h.update(f.encode() + b"\0" + fh.read())
        _CODE_VERSION.append(h.hexdigest()[:8])
    return _CODE_VERSION[0]


def scope_name(data_dir: str, state: str) -> str:
    base = os.path.basename(os.path.normpath(data_dir)) or "data"
    digest = hashlib.sha1("|".join((os.path.abspath(data_dir), code_version(), state)).encode()).hexdigest()[:10]
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in base)
    return f"{safe}-{digest}"


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _has_data_files(spark: SparkSession, path: str) -> bool:
    folder, fs = _file_system(spark, path)
    files = fs.listFiles(folder, True) if fs.exists(folder) else None
    while files and files.hasNext():
        if files.next().getPath().getName().startswith("part-"):
            return True
    return False


def input_state(spark: SparkSession, data_dir: str) -> str:
    """Names, sizes and change times of the source tables' files."""
    found = []
    for name in (f"{table}.{kind}" for table in SOURCE_TABLES for kind in ("parquet", "csv")):
        folder, fs = _file_system(spark, f"{data_dir.rstrip('/')}/{name}")
        if fs.exists(folder):
            files = fs.listFiles(folder, True)
            while files.hasNext():
                f = files.next()
                found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return "\n".join(sorted(found))


class LostFilesError(RuntimeError):
    """Tasks wrote a table to folders of their own machines, where no other machine sees it."""


class TableStore:
    """Stored tables of one input folder, in its present state and under given settings.

    Every write makes a new version in a folder of its own, so a table that is
    being read is never changed.  Readers get the latest complete version.
    """

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS):
        self.spark = spark
        self.root = f"{_root(spark)}/fadewatch/{scope_name(data_dir, repr(settings) + input_state(spark, data_dir))}"

    @classmethod
    def of_streams(cls, spark: SparkSession, data_dir: str) -> TableStore:
        """The store of streaming jobs, which go on where they stopped when files arrive."""
        store = cls.__new__(cls)
        store.spark, store.root = spark, f"{_root(spark)}/fadewatch/{scope_name(data_dir, 'streams')}"
        return store

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def new_version(self, name: str) -> str:
        """A folder for a new version of ``name``."""
        return f"{self.path(name)}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def finish(self, path: str, rows: DataFrame) -> DataFrame:
        """Mark the version at ``path``, to which ``rows`` were written, as complete and read it."""
        target, fs = _file_system(self.spark, f"{path}/{SCHEMA_FILE}")
        # Only a table without rows may have no files.
        if not _has_data_files(self.spark, path) and not rows.isEmpty():
            raise LostFilesError(f"no file of the table written to {path} can be seen; set {STORE_CONF} to a folder that all machines share")
        out = fs.create(target)
        out.writeBytes(rows.schema.json())
        out.close()
        return self.load(path)

    def load(self, path: str) -> DataFrame:
        """A complete version of a table."""
        source, fs = _file_system(self.spark, f"{path}/{SCHEMA_FILE}")
        found = fs.open(source)
        schema = T.StructType.fromJson(json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(found, "UTF-8")))
        found.close()
        return self.spark.read.schema(schema).parquet(path)

    def latest(self, name: str) -> str | None:
        """The latest complete version's folder, if there is any."""
        folder, fs = _file_system(self.spark, self.path(name))
        if not fs.exists(folder):
            return None
        versions = sorted((f.getPath().toString() for f in fs.listStatus(folder)), reverse=True)
        return next((v for v in versions if fs.exists(_file_system(self.spark, f"{v}/{SCHEMA_FILE}")[0])), None)

    def names(self, name: str) -> list[str]:
        """Tables in the folder of ``name``."""
        folder, fs = _file_system(self.spark, self.path(name))
        return [f"{name}/{f.getPath().getName()}" for f in fs.listStatus(folder)] if fs.exists(folder) else []

    def write(self, df: DataFrame, name: str, partition_by: tuple = (), sort_within: tuple = ()) -> DataFrame:
        """Store ``df`` as the new version of table ``name`` and return a DataFrame reading it back."""
        if sort_within:
            df = df.sortWithinPartitions(*sort_within)
        writer, path = df.write, self.new_version(name)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.finish(path, df)

    def exists(self, name: str) -> bool:
        return self.latest(name) is not None

    def cached(self, name: str, build, partition_by: tuple = ()) -> DataFrame:
        """The stored table ``name``, written from ``build()`` first if absent."""
        if not self.exists(name):
            return self.write(build(), name, partition_by=partition_by)
        return self.read(name)

    def read(self, name: str, producer: str | None = None) -> DataFrame:
        path = self.latest(name)
        if path is None:
            raise MissingTableError(
                f"stored table '{name}' not found at {self.path(name)}; run the '{producer or name}' job first"
            )
        return self.load(path)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set from ``spark.checkpoint.dir``
    when the context has none; falls back to a folder under the table store."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        configured = f"{_root(spark)}/fadewatch/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured
