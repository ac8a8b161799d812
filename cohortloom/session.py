"""Build a Spark session tuned for these jobs. The settings do not affect results."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Incremental and streaming jobs run the same plans repeatedly. These settings let them reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("cohortloom").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def local_session(cores: int, settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a local-mode session tuned for a few small input files."""
    local_settings = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": str(256 * 1024),
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session(f"local[{cores}]", local_settings | (settings or {}))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for repartitioning data that is expensive to process relative to its size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
