"""Create and configure Spark sessions, and run independent actions concurrently."""

import os
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Rows with hundreds of columns touch many memory pages and need a large cache for generated code.
_LOCAL_JAVA_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
)


def build_session() -> SparkSession:
    """Get or create a session on the master passed to ``spark-submit``."""
    return (
        SparkSession.builder.appName("riskloom").config(map=_SPARK_CONF).getOrCreate()
    )


def local_session(cores: int | None = None, memory: str = "6g") -> SparkSession:
    """Get or create a local-mode session, using all cores by default."""
    cores = cores or os.cpu_count()
    local_conf = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": memory,
        # Every stage allocates a full block to broadcast its tasks, and boosting runs thousands of tiny stages.
        "spark.broadcast.blockSize": "128k",
        "spark.driver.extraJavaOptions": _LOCAL_JAVA_OPTIONS,
    }
    builder = SparkSession.builder.appName("riskloom").master(f"local[{cores}]")
    return builder.config(map=_SPARK_CONF | local_conf).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session's SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run the actions concurrently to keep all cores busy, and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
