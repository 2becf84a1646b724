"""Session settings and the shared working folder that jobs write into."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: event times are UTC wall-clock values, and a JSON
# object with a repeated key keeps its last value, as common JSON readers do.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings that the jobs' semantics depend on."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The folder shared by the cluster for intermediate tables and job outputs.

    It is ``spark.checkpoint.dir`` (or the checkpoint folder of the context). A local
    session without one gets a fresh temporary folder; a cluster session without one
    is an error, since a machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="repopulse-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A new, empty folder under the shared root for one run of a job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/repopulse/{kind}-{stamp}-{uuid.uuid4().hex[:8]}"


def run_time() -> datetime:
    """The wall-clock time of a run, in UTC without zone, to the microsecond."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def materialize(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` once as Parquet at ``path`` (a folder this run owns) and read it back.

    This cuts the lineage like a checkpoint, but computes the frame only once, and the
    result survives the loss of any executor.
    """
    df.write.mode(mode).option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)
