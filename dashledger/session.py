"""SparkSession configuration for the jobs. These settings affect performance only, not results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split join partitions skewed by a hot workspace or dashboard, even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 timestamp encoding has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Jobs generate more classes than the default codegen cache holds, and streams reuse them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Spark regenerates the plan description after every stage. The verbose format takes about 10% of planning time.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("dashledger").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        sc = spark.sparkContext
        spark.conf.set(
            _SHUFFLE_PARTITIONS_KEY,
            default_shuffle_partitions(sc.master, sc.defaultParallelism),
        )
    return spark


def default_shuffle_partitions(master: str, cores: int) -> int:
    """Return the default number of shuffle partitions.

    The cluster default is deliberately high: AQE coalesces small partitions but cannot split aggregation partitions.
    """
    return 4 * cores if master.startswith("local") else max(4 * cores, 4096)
