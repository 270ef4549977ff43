"""Spark session defaults and the shared work folder.

Stored tables, stream checkpoints and lineage cuts live under the folder that
``spark.checkpoint.dir`` names, so that every executor sees them. Only when that
setting is absent on a local master does the library pick a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

#: So many rows of the largest input go to one task of a shuffle, so that a task's memory doesn't grow with the input.
ROWS_PER_PARTITION = 500_000
_LOCAL_ROOTS: dict[int, str] = {}
#: Paths of the copies staged since the innermost ``staged_copies`` began.
_STAGED: ContextVar[list[str] | None] = ContextVar("staged", default=None)


def build_session(master: str = "local[*]", app: str = "stellate", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None, driver_memory: str = "8g") -> SparkSession:
    """A session with the settings the jobs are written for (AQE on, UTC, no UI)."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", driver_memory)
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir``. If it is unset and the master is local, a new
    temporary folder is taken once per session and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    key = id(sc)
    if key not in _LOCAL_ROOTS:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="stellate-")
        sc.setCheckpointDir(root + "/rdd")
        _LOCAL_ROOTS[key] = root
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_LOCAL_ROOTS[key] + "/rdd")
    return _LOCAL_ROOTS[key]


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the work root, unique to this call."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage", **options: str) -> DataFrame:
    """Cuts lineage by writing ``df`` as a Parquet table in the shared folder and reading it back.

    The written table survives the loss of any executor, and the re-read plan starts
    from a plain scan (with file statistics) instead of the whole upstream plan.
    ``options`` go to the writer.
    """
    spark = df.sparkSession
    path = new_work_path(spark, f"tmp/{name}")
    if (staged := _STAGED.get()) is not None:
        staged.append(path)
    df.write.mode("errorifexists").options(**options).parquet(path)
    return spark.read.parquet(path)


@contextmanager
def partitions_for(rows: DataFrame) -> Iterator[None]:
    """Shuffles of jobs that run inside get enough partitions for ``rows``, and never fewer than the session's setting.

    Adaptive execution merges those that turn out small. The setting belongs to the session: enter from one thread only.
    """
    conf, name = rows.sparkSession.conf, "spark.sql.shuffle.partitions"
    usual = conf.get(name)
    conf.set(name, str(max(int(usual), -(-rows.count() // ROWS_PER_PARTITION))))
    try:
        yield
    finally:
        conf.set(name, usual)


def delete_path(spark: SparkSession, path: str) -> None:
    """Deletes a file or folder. Callers pass only what this process has written itself."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


@contextmanager
def staged_copies(spark: SparkSession) -> Iterator[None]:
    """Deletes the copies that ``materialize`` writes inside, also from ``run_concurrently``, when the block ends.

    What leaves the block must not read them any more: write it first.
    """
    staged: list[str] = []
    token = _STAGED.set(staged)
    try:
        yield
    finally:
        _STAGED.reset(token)
        for path in staged:
            delete_path(spark, path)


def run_concurrently(tasks, max_workers: int = 6) -> list:
    """Runs independent driver-side job submissions in threads; Spark schedules their jobs together.

    Useful when many small tables each need a few short jobs: their stages share the
    executors instead of waiting for one another. Results come back in task order.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [pool.submit(copy_context().run, task) for task in tasks]
        return [f.result() for f in futures]
