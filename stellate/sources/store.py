"""Stored star tables: Parquet data folders made visible by commit files.

A stored table is a folder holding ``data/<load>-<attempt>/`` Parquet folders and a
``_loads/`` log. A load writes its rows to a fresh attempt folder; only after Spark's
job commit has finished does it add ``_loads/<seq>-<load>.json`` (written under a
temporary name, then renamed). Readers see exactly the committed loads since the last
refresh, so a load that stops part-way is invisible and can simply be run again; a
load whose id is already committed is skipped. Paths go through the Hadoop file
system API, so the same code works on local disks, HDFS and object stores.

One writer per table at a time is assumed.
"""

from __future__ import annotations

import json
import threading
import uuid
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class LoadEntry:
    seq: int
    load_id: str
    mode: str          # "append" or "refresh"
    data: str          # data folder, relative to the table folder
    rows: int
    schema: str        # JSON of the StructType


class CommitConflict(RuntimeError):
    """Another writer has committed since this one looked; look again and retry."""


class Files:
    #: On a local disk a rename replaces its target, so writers of one process take turns; other stores refuse by themselves.
    _lock = threading.Lock()

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self.spark = spark
        self.path = jvm.org.apache.hadoop.fs.Path(path)
        self.fs = self.path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def child(self, *parts: str):
        p = self.path
        for part in parts:
            p = self._jvm.org.apache.hadoop.fs.Path(p, part)
        return p

    def exists(self, p) -> bool:
        return self.fs.exists(p)

    def list_names(self, p) -> list[str]:
        if not self.fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self.fs.listStatus(p))

    def read_text(self, p) -> str:
        stream = self.fs.open(p)
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def write_new(self, p, text: str) -> None:
        """Writes a whole file that must not exist yet: of several writers one succeeds, the others get CommitConflict."""
        hadoop = self._jvm.org.apache.hadoop.fs
        tmp = hadoop.Path(p.getParent(), f"._tmp-{uuid.uuid4().hex}")
        out = self.fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        rename = getattr(hadoop, "Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename, 1)
        options[0] = rename.NONE
        files = hadoop.FileContext.getFileContext(self.fs.getUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        try:
            with self._lock:
                files.rename(tmp, p, options)
        except Py4JJavaError as error:
            self.fs.delete(tmp, False)
            if "FileAlreadyExists" in error.java_exception.getClass().getName():
                raise CommitConflict(p.toString()) from None
            raise

    def write_atomic(self, p, text: str) -> None:
        tmp = self._jvm.org.apache.hadoop.fs.Path(p.getParent(), f"._tmp-{uuid.uuid4().hex}")
        out = self.fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not self.fs.rename(tmp, p):
            self.fs.delete(tmp, False)
            raise RuntimeError(f"could not commit {p.toString()}")


class StoredTable:
    """One stored table under ``path``; see the module docstring for the layout."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._fs = Files(spark, self.path)

    # -- log -------------------------------------------------------------------------
    def entries(self) -> list[LoadEntry]:
        log = self._fs.child("_loads")
        out = []
        for name in self._fs.list_names(log):
            if name.endswith(".json") and not name.startswith("."):
                out.append(LoadEntry(**json.loads(self._fs.read_text(self._fs.child("_loads", name)))))
        return sorted(out, key=lambda e: e.seq)

    def current_entries(self) -> list[LoadEntry]:
        entries = self.entries()
        start = max((i for i, e in enumerate(entries) if e.mode == "refresh"), default=0)
        return entries[start:]

    def is_committed(self, load_id: str) -> bool:
        return any(e.load_id == load_id for e in self.entries())

    def declared_schema(self) -> StructType | None:
        p = self._fs.child("_schema.json")
        return StructType.fromJson(json.loads(self._fs.read_text(p))) if self._fs.exists(p) else None

    # -- reads -----------------------------------------------------------------------
    def read(self) -> DataFrame:
        """The committed rows since the last refresh (an empty frame for a new table)."""
        entries = self.current_entries()
        if not entries:
            schema = self.declared_schema() or StructType([])
            return self.spark.createDataFrame([], schema)
        schema = StructType.fromJson(json.loads(entries[-1].schema))
        paths = [f"{self.path}/{e.data}" for e in entries]
        return self.spark.read.schema(schema).parquet(*paths)

    def max_key(self, key: str) -> int:
        """Highest stored surrogate key, 0 for an empty table."""
        entries = self.current_entries()
        if not entries:
            return 0
        value = self.read().agg(F.max(key)).first()[0]
        return int(value or 0)

    # -- writes ----------------------------------------------------------------------
    def create(self, schema: StructType) -> bool:
        """Declares the table's layout; an existing declaration is left alone. True when created."""
        p = self._fs.child("_schema.json")
        if self._fs.exists(p):
            return False
        self._fs.fs.mkdirs(p.getParent())
        self._fs.write_atomic(p, schema.json())
        return True

    def begin(self, load_id: str) -> str:
        """A fresh attempt folder (relative) for ``load_id``; nothing in it is visible yet."""
        return f"data/{load_id}-{uuid.uuid4().hex[:12]}"

    def write_attempt(self, df: DataFrame, data: str) -> int:
        df.write.mode("errorifexists").parquet(f"{self.path}/{data}")
        return self.spark.read.parquet(f"{self.path}/{data}").count()

    def commit(self, load_id: str, mode: str, data: str, rows: int, schema: StructType) -> None:
        entries = self.entries()
        seq = (entries[-1].seq + 1) if entries else 1
        entry = LoadEntry(seq, load_id, mode, data, rows, schema.json())
        log = self._fs.child("_loads")
        self._fs.fs.mkdirs(log)
        self._fs.write_atomic(self._fs.child("_loads", f"{seq:08d}-{load_id}.json"), json.dumps(entry.__dict__))

    def load(self, df: DataFrame, load_id: str, mode: str = "append") -> bool:
        """Writes ``df`` as load ``load_id``; False (and nothing written) if that load is committed."""
        if mode not in ("append", "refresh"):
            raise ValueError(f"unknown load mode {mode!r}")
        if self.is_committed(load_id):
            return False
        data = self.begin(load_id)
        rows = self.write_attempt(df, data)
        self.commit(load_id, mode, data, rows, df.schema)
        return True
