"""Session helpers.

All time arithmetic in the library assumes the session time zone is UTC:
local wall-clock values are kept as ``TIMESTAMP_NTZ`` and converted with an
explicit zone, instants are ``TIMESTAMP``.  ``use_utc`` pins that setting.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, which every operator relies on."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def local_session(app_name: str = "gridledger", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and small runs (UI off, AQE on, UTC)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """Folder for stream checkpoints and job state: the cluster's ``spark.checkpoint.dir``.

    On a cluster the setting is required, since executors and restarts must
    see the same files.  Only a local-mode session without it gets a fresh
    temporary folder, which then becomes its checkpoint directory.
    """
    root = checkpoint_root(spark)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="gridledger-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def state_folder(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Stable state folder of one job over one set of landed tables, so a rerun resumes it."""
    digest = hashlib.sha256(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{shared_root(spark)}/gridledger/{job}/{digest}"


def output_folder(spark: SparkSession, job: str, output_dir: str | None = None) -> str:
    """Where one run of a job writes its tables: ``output_dir``, or a new folder of the job's under the shared one.

    Tables are never overwritten: a run into a folder that already holds them fails.
    """
    return (output_dir or f"{shared_root(spark)}/gridledger-outputs/{job}/{uuid.uuid4().hex}").rstrip("/")


# Stage folders written by this process and not yet removed.
_stage_folders: set[str] = set()


def store_stage(df: DataFrame) -> tuple[DataFrame, str]:
    """Write ``df`` once as Parquet under the shared checkpoint folder; the stored rows and their folder."""
    spark = df.sparkSession
    path = f"{shared_root(spark)}/gridledger-stages/{uuid.uuid4().hex}"
    df.write.parquet(path)
    _stage_folders.add(path)
    return spark.read.schema(df.schema).parquet(path), path


def remove_stage(spark: SparkSession, path: str) -> None:
    """Delete a stage folder that ``store_stage`` wrote in this process; any other path is left alone."""
    if path in _stage_folders:
        _stage_folders.discard(path)
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def release_stages(spark: SparkSession) -> None:
    """Delete every stage folder of this process, once the results that read them have been written or shown."""
    for path in list(_stage_folders):
        remove_stage(spark, path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Used at the fan-out points of a pipeline (typed readings, canonical
    intervals, valued half-hours, cash flows): every downstream branch then
    scans the stored rows, with column pruning and filter pushdown, instead of
    re-deriving them from the raw tables, and a lost executor re-reads files
    rather than replaying the lineage.  Unlike ``DataFrame.checkpoint``, the
    write computes the plan exactly once.  ``release_stages`` removes the
    folders when their results are no longer needed.
    """
    return store_stage(df)[0]
