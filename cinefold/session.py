"""The Spark session used by the command line and by scripts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Allows writing multiple tables in a single pass without first sorting rows by table.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Recording the Python call site of every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Without ``master``, resources and deployment are left to ``spark-submit``.

    Any other Spark 4.1 session also works, but parsing JSON enables duplicate keys on that session.
    """
    builder = SparkSession.builder.appName("cinefold").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
