"""SparkSession setup for the CLI. The library itself works with any session."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_REGION = "us-east-1"


def get_object_store_settings(
    environ: Mapping[str, str] = os.environ,
) -> dict[str, str]:
    """Return settings for `s3a://` paths. Hadoop resolves credentials itself, so they never appear in plans or logs."""
    return {
        "spark.hadoop.fs.s3a.endpoint.region": environ.get("AWS_REGION", DEFAULT_REGION)
    }


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, `spark-submit` controls the master and resource sizing."""
    builder = SparkSession.builder.appName("tallyhour").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            # Recording the Python call site of every column operation takes longer than planning the query.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **get_object_store_settings(),
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()
