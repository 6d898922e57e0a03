"""Session settings and the shared work folder.

Jobs read their settings from the active session. The work folder for
streaming checkpoints and intermediate tables is the cluster's shared
``spark.checkpoint.dir``; on a cluster the library never invents a machine-local one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution (runtime
# partition coalescing, skew-join splitting, broadcast conversion).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tradewind",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or fetch a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Set either as a Spark conf or through ``SparkContext.setCheckpointDir``.
    A local-mode session (one machine is the whole cluster) without one gets a
    fresh folder in the system temp folder. On a cluster it raises instead:
    streaming state or intermediate tables in a machine-local folder would not
    survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    jdir = sc._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tradewind-"))
        return sc._jsc.sc().getCheckpointDir().get().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; set it to a shared folder "
        "(e.g. SparkContext.setCheckpointDir) before running this job")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tradewind/{job}/{uuid.uuid4().hex}"
