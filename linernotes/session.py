"""Spark session setup with defaults tuned for these jobs. The library itself works with any session."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.app.name": "linernotes",
    "spark.ui.enabled": "false",
    # Clean up unreferenced checkpoints so that streaming and iterative jobs do not fill the checkpoint folder.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Lower the thresholds for splitting skewed partitions. Hot keys compress well, so their size understates the work.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    # Write timestamps with min/max statistics to enable predicate pushdown on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def create_session() -> SparkSession:
    """Return the active session or create one. Settings from `spark-submit` override the defaults."""
    if active := SparkSession.getActiveSession():
        return active
    conf = SparkConf()
    for name, value in DEFAULTS.items():
        conf.setIfMissing(name, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()
