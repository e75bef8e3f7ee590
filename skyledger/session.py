"""Session settings for running the warehouse jobs locally.

On a cluster the jobs use whatever session the platform provides; these
settings only matter for local runs and tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "skyledger", checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with adaptive execution on and the web UI off.

    ``checkpoint_dir`` becomes ``spark.checkpoint.dir``, the folder the jobs
    write their warehouse and checkpoints under.
    """
    partitions = shuffle_partitions or cores
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return (
        builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
