"""Session settings and the shared checkpoint folder.

Jobs cut long lineages and keep restartable state under the folder the cluster
names in ``spark.checkpoint.dir``; they never invent a machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings every job relies on: wall-clock arithmetic in UTC, adaptive execution for
# skewed keys and runtime join choice, and partial window limits before shuffles.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # As JSON parsing into structs does: of a key that stands twice in an object, the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def apply_job_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs assume."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def _configured_root(spark: SparkSession) -> str | None:
    """The checkpoint folder set for the session or its context, if any."""
    return spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session; raises if none is set."""
    root = _configured_root(spark)
    if not root:
        raise RuntimeError(f"{CHECKPOINT_KEY} is not set; the jobs need a shared folder for state and staging")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, default: str | None = None) -> str:
    """The session's checkpoint folder. A local session without one gets ``default`` or a new temporary folder;
    on a cluster, where no machine sees another's temporary folder, a missing one is an error."""
    if not _configured_root(spark):
        master = spark.sparkContext.master
        if master.startswith("local") and not master.startswith("local-cluster"):
            spark.conf.set(CHECKPOINT_KEY, default or tempfile.mkdtemp(prefix="run-"))
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Folder where a job writes its tables: ``out_dir`` if given, else a fresh folder under the checkpoint root."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage (a lost executor re-reads the staged files instead of recomputing)
    and lets several consumers read, column-pruned, what was computed once.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/staging/{name}-{uuid.uuid4().hex[:12]}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def local_session(app: str = "vaxgrid", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session for tests and timing runs, with the web UI off."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    apply_job_conf(spark)
    return spark
