"""SparkSession configuration tuned for these jobs. Other sessions work but are slightly slower."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Searches, micro-batches and graph iterations repeat the same stages. These two settings let
    # them reuse generated code that the JVM has already optimised.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every Column operation costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs add no JARs, and a class loader per session slows down every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Local mode runs the driver and executor in one JVM, so it is sized and tuned for throughput.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
        " -XX:InitialRAMPercentage=12 -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the project defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName("factatlas").config(map=DEFAULT_SETTINGS)
    if master:
        builder = builder.master(master)
    if master and master.startswith("local"):
        builder = builder.config(map=LOCAL_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def overridden(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override Spark settings. Changes are visible to all threads using the session."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count before AQE coalescing, at least the default parallelism."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(num_partitions, spark.sparkContext.defaultParallelism)
