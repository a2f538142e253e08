"""Spark session builders with recommended settings. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Batches and iterations reuse plans that need more than the default 100 codegen cache entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Checkpoints contain patient data, so delete them once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing a Python call site for every expression makes building plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Adaptive query execution regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_LOCAL_CONFIG = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -XX:MetaspaceSize=512m",
    # Each streaming query clones the session. Disabling isolation lets them share compiled classes.
    "spark.sql.artifact.isolation.enabled": "false",
}


def get_or_create_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session or create one. `spark-submit` sets the master and resources."""
    config = {**RECOMMENDED_CONFIG, **(overrides or {})}
    return SparkSession.builder.appName("chartfold").config(map=config).getOrCreate()


def get_or_create_local_session(
    cores: int, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session, suitable for experimentation and small hospitals."""
    parallelism_config = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return get_or_create_session(
        {**_LOCAL_CONFIG, **parallelism_config, **(overrides or {})}
    )
