"""Spark session helpers.

The library never creates a session on its own; callers pass one in. These
helpers give command-line tools and tests a session configured the way the
jobs expect (AQE with skew-join splitting, UTC session time, no UI).
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the jobs rely on. AQE re-plans joins at runtime (broadcasting a
# side only once its measured size is below the threshold) and splits skewed
# shuffle partitions, which matters because one user places about a tenth of
# all carts and twenty products fill about 15% of all lines.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "shopstar",
                  extra: dict | None = None) -> SparkSession:
    """A local session for tools and tests."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = "8g"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size range partitioning."""
    value = spark.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(1, int(value))
    except ValueError:
        return 200


def bound_task_input(spark: SparkSession) -> None:
    """Let AQE merge shuffle partitions to 16 MB a task instead of 64 MB, unless the caller chose a size.

    Order lines are narrow and compress well. Sorting 64 MB of them for a join and counting their distinct orders takes
    a task about a gigabyte of memory.
    """
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    if size not in spark.conf.getAll:
        spark.conf.set(size, DEFAULT_CONF[size])


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that write tables or keep streaming state put them there. When the
    setting is absent a local-mode session gets a fresh folder of its own
    (as in tests); a cluster session without it is refused, since a
    machine-local folder would not be shared by the executors.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None)
    if conf_dir:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shopstar-checkpoints-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
