"""A SparkSession configured the way the jobs of this package expect."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on: ANSI casts (bad values fail loads instead of
# turning into NULL), UTC session time, adaptive execution with skew-join
# splitting, and no web UI.
SESSION_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "dunning", **conf: str) -> SparkSession:
    """Create or get a session with :data:`SESSION_SETTINGS` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
