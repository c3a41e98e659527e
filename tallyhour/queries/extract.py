"""Read an extract and create trial deployments from it."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhour import schemas
from tallyhour.deployment import Deployment
from tallyhour.execution import new_scratch_path
from tallyhour.partitions import FIRST_HOUR, HourRange
from tallyhour.sources.folders import FILE_FORMAT_OPTIONS, Location, escape_glob
from tallyhour.sources.landing import LandingExtract
from tallyhour.sources.restore import restore_bucket
from tallyhour.sources.stage import StageExtract

# The hour range covered by an extract's run log and lake data.
PERIOD = HourRange.of_days(FIRST_HOUR.day, date(2024, 1, 30))

TABLES = {
    "activity_events": schemas.RECEIVED_EVENT_SCHEMA,
    "event_origins": schemas.columns(event_origin=schemas.STRING),
    "raw_files": schemas.BUCKET_OBJECT_SCHEMA,
    "raw_lines": schemas.RAW_LINE_SCHEMA,
    "warehouse_rollups": schemas.WAREHOUSE_ROLLUP_SCHEMA,
    "staged_files": schemas.STAGED_FILE_SCHEMA,
    "staged_rows": schemas.STAGED_ROW_SCHEMA,
    "load_history": schemas.LOAD_ATTEMPT_SCHEMA,
    "run_steps": schemas.RUN_STEP_SCHEMA,
    # This feed stores `ts` without a time zone. Declaring it as TIMESTAMP reads it as UTC.
    "events": schemas.columns(
        ts=schemas.TIMESTAMP,
        user_id=schemas.BIGINT,
        event_type=schemas.STRING,
        props=schemas.STRING,
    ),
}

STREAM_BATCHES = 3


@dataclass(frozen=True)
class Extract:
    spark: SparkSession
    data_dir: str

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLES[table]).parquet(
            f"{self.data_dir}/{table}.parquet"
        )

    @property
    def events(self) -> DataFrame:
        return self["activity_events"]

    @property
    def origins(self) -> DataFrame:
        return self["event_origins"]

    @property
    def landing(self) -> LandingExtract:
        return LandingExtract(self["raw_files"], self["raw_lines"], self.origins)

    @property
    def stage(self) -> StageExtract:
        return StageExtract(self["staged_files"], self["staged_rows"])

    def origin_names(self) -> list[str]:
        return sorted(origin for (origin,) in self.origins.collect())

    def trial(self, **settings) -> Deployment:
        """Create an empty deployment in a new scratch folder."""
        root = new_scratch_path(self.spark, "trial")
        return Deployment(self.spark, root, f"{root}/landing", **settings)

    def trial_with_bucket(self, prefix: str = "") -> Deployment:
        """Create a trial deployment with the extract's origins and gzipped copies of its landing files under `prefix`."""
        deployment = self.trial(origins=self.origin_names())
        self.restore(
            deployment,
            self.landing.files().filter(F.col("object_key").startswith(prefix)),
        )
        return deployment

    def restore(self, deployment: Deployment, objects: DataFrame) -> DataFrame:
        """Restore `objects` to a trial deployment's bucket and return the `object_key` to `stored_key` mapping."""
        return restore_bucket(
            Location(self.spark, deployment.landing_root), objects, self["raw_lines"]
        )

    def stream(
        self, table: str, without: Sequence[str] = (), num_batches: int = STREAM_BATCHES
    ) -> DataFrame:
        """Read a table as a file stream of about `num_batches` micro-batches, dropping the columns in `without`."""
        df = self[table].drop(*without)
        folder = new_scratch_path(self.spark, "stream")
        target_file_count = num_batches * self.spark.sparkContext.defaultParallelism
        df.write.options(
            **FILE_FORMAT_OPTIONS,
            maxRecordsPerFile=math.ceil(df.count() / target_file_count),
        ).parquet(folder)
        files_per_batch = math.ceil(
            len(Location(self.spark, folder).children()) / num_batches
        )
        reader = self.spark.readStream.schema(df.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.parquet(escape_glob(folder))
