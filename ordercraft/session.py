"""Session helpers: a local session for development, and shared work folders."""

from __future__ import annotations

import atexit
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "ordercraft") -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, adaptive
    execution on, UI off, UTC time zone."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def is_local(spark: SparkSession) -> bool:
    """True when all executors share the machine of the driver process."""
    master = spark.sparkContext.master
    return master.startswith("local") and not master.startswith("local-cluster")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.  A local session without
    the setting gets a fresh folder under the system temp dir; a cluster session
    raises, because its executors cannot see each other's local disks."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="ordercraft-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return str(root).rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for saved tables: the session's ``spark.sql.warehouse.dir``."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root.rstrip("/")


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


#: Folders that this process made, removed by :func:`drop_staged` or at exit.
_STAGED: dict[str, SparkSession] = {}


def stage_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder, owned by this process."""
    path = f"{checkpoint_root(spark)}/staged/{unique_name(name)}"
    _STAGED[path] = spark
    return path


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under the shared checkpoint folder
    and return it read back.  Used where one intermediate result feeds several
    branches of a plan: every branch then scans the same files (with column pruning)
    instead of recomputing the shuffles that made them.  The files survive lost
    executors; they go with :func:`drop_staged` or when the process ends."""
    spark = df.sparkSession
    path = stage_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    staged = spark.read.schema(df.schema).parquet(path)
    staged.staged_path = path
    return staged


#: Held while the setting below is changed.
_SHUFFLE_LOCK = threading.RLock()


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Results written inside free the disk space of their shuffles as soon as they are
    written, not when the session happens to collect garbage."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with _SHUFFLE_LOCK:
        before = spark.conf.get(setting)
        spark.conf.set(setting, True)
        try:
            yield
        finally:
            spark.conf.set(setting, before)


def drop_staged(*tables: DataFrame) -> None:
    """Delete tables made by :func:`stage_table` once nothing reads them any more."""
    for table in tables:
        _delete_staged(getattr(table, "staged_path", ""))


def _delete_staged(path: str) -> None:
    spark = _STAGED.pop(path, None)
    if spark is not None:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


@atexit.register
def _drop_all_staged() -> None:
    for path, spark in list(_STAGED.items()):
        if spark.sparkContext._jsc is not None and not spark.sparkContext._jsc.sc().isStopped():
            _delete_staged(path)
