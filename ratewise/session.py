"""Session helpers: building a session and finding the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC days, adaptive execution (runtime
# coalescing and skew-join splitting), and Arrow for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ratewise",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    On a cluster leave ``master`` unset so the launcher decides; locally pass
    ``local[N]``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach
    (HDFS, S3, ...); an unset value is an error there. Only in local mode
    (a laptop, a test) is a fresh local folder created and registered.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    master = spark.conf.get("spark.master", "") or ""
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach; "
                         "a local temporary folder only works in local mode")
    configured = tempfile.mkdtemp(prefix="ratewise-ckpt-")
    spark.conf.set("spark.checkpoint.dir", configured)
    return configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the checkpoint root for one job's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str, session: SparkSession | None = None):
    """Write ``df`` as Parquet under the shared checkpoint folder and read it
    back: one job, and the result has no lineage to recompute if an
    executor is lost (unlike ``checkpoint(eager=True)``, which runs the plan
    once to count and again to write).

    ``session`` reads it back in place of the frame's own: the sessions that
    stateful streams give their batches plan without adaptive execution."""
    path = scratch_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return (session or df.sparkSession).read.parquet(path)


# Target bytes per partition for data the library sizes itself.
PARTITION_BYTES = 64 * 1024 * 1024


def partitions_for(n_bytes: float) -> int:
    """Partitions needed to keep each near ``PARTITION_BYTES``."""
    return max(1, int(-(-float(n_bytes) // PARTITION_BYTES)))
