"""SparkSession helpers. Library functions use the session they are given and never modify its configuration."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column operation slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tripflow",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Pass Spark configuration, such as executor count and size, in ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULTS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def derive_session(
    spark: SparkSession, overrides: Mapping[str, object]
) -> SparkSession:
    """Create a session in the same application that inherits ``spark``'s configuration and applies ``overrides``."""
    session = spark.newSession()
    defaults = session.conf.getAll
    inherited_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if defaults.get(key) != value
    }
    # A builder can set configs that are rejected at runtime, so write to SQLConf directly to bypass that check.
    sql_conf = session._jsparkSession.sessionState().conf()
    for key, value in {**inherited_conf, **overrides}.items():
        sql_conf.setConfString(key, str(value))
    return session


def bind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Rebind a batch or streaming DataFrame to ``session`` so it runs with that session's configuration."""
    view_name = f"handed_over_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        ).select("*")
    finally:
        session.catalog.dropGlobalTempView(view_name)
