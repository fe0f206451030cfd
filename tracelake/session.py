"""Session settings and the reliable checkpoint folder used by iterative operators."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the engine is designed around. AQE re-plans joins at runtime
# (broadcast when the measured side is small, skew splitting for hot keys,
# partition coalescing after selective filters).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # iterative operators checkpoint every round: delete checkpoint files once their frames are gone
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.cleaner.periodicGC.interval": "5min",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tracelake", extra: dict | None = None,
                  driver_memory: str = "16g") -> SparkSession:
    """Create (or reuse) a session with the engine's recommended settings.

    ``driver_memory`` matters in local mode only, where the driver JVM also
    runs the tasks.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, configuring it when needed.

    The folder named by ``spark.checkpoint.dir`` (or already set on the
    context) is used as is. Only a local-mode session without such a folder
    gets a private temporary one: a local session runs on one machine, so a
    local folder is reliable there. On a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder: iterative lineage "
            "operators cut their plans with reliable checkpoints")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tracelake-ckpt-"))
    return sc.getCheckpointDir()
