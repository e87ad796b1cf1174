"""Spark session settings and the shared work folder.

Every job that writes intermediate or final tables takes an explicit output
folder.  When a caller does not give one, jobs write under the folder the
cluster names in ``spark.checkpoint.dir``: that folder is shared by all
executors and survives the loss of any of them.  Only a local session without
that setting gets a private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for the jobs at any scale: adaptive execution re-plans
# joins and coalesces small shuffle partitions at run time, and splits skewed
# join partitions (one hospital holds about a tenth of all lines).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "billwatch",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a private one on a local session.

    Reads ``spark.checkpoint.dir`` (or the folder set on the SparkContext).  A
    session running on a cluster without it is an error: a machine-local
    folder would not be visible to the other executors.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="billwatch-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/billwatch/{name}-{uuid.uuid4().hex[:12]}"
