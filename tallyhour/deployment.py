"""Storage locations and table definitions for a deployment."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhour import schemas
from tallyhour.execution import create_local_df
from tallyhour.partitions import ORIGINS
from tallyhour.sources.landing import LandingBucket
from tallyhour.sources.run_log import RunLog
from tallyhour.sources.stage import ROLLUP_FOLDER, ParquetStage
from tallyhour.sources.tables import (
    BY_DATE_HOUR_ORIGIN,
    BY_LANDING_FOLDER,
    BY_PARTITION,
    FLAT,
    PartitionLayout,
    Table,
)

ROLLUP_TABLE = "rollup_daily_activity"
EVENTS_TABLE = "events_raw"


@dataclass(frozen=True)
class Deployment:
    """The landing bucket, plus the lake, stage, warehouse and logs under `root`.

    Environments such as local and production are deployments with different roots. If `database`
    is set, warehouse tables are also registered in the session's catalog.

    `rollup_layout` is fixed when the rollup table is created. `BY_PARTITION` suits hourly runs,
    which then overwrite one small partition. `BY_DAY` produces fewer files for a table that is
    merged in bulk, and `FLAT` avoids a shuffle for an append-only table.
    """

    spark: SparkSession
    root: str
    landing_root: str
    origins: Sequence[str] = ORIGINS
    database: str | None = None
    rollup_layout: PartitionLayout = BY_PARTITION

    @property
    def landing(self) -> LandingBucket:
        return LandingBucket(self.spark, self.landing_root, self.origins)

    @property
    def lake(self) -> Table:
        return self.table("lake/events", schemas.LAKE_EVENT_SCHEMA, BY_DATE_HOUR_ORIGIN)

    @property
    def quarantine(self) -> Table:
        """Invalid lines quarantined during ingestion into the lake."""
        return self.table("lake/quarantine", schemas.QUARANTINED_LINE_SCHEMA)

    @property
    def ingested_files(self) -> Table:
        """Manifest of landing files ingested into the lake, with their metadata at ingestion time."""
        return self.table(
            "lake/ingested_files", schemas.INGESTED_FILE_SCHEMA, BY_LANDING_FOLDER
        )

    @property
    def retired_partitions(self) -> Table:
        """Partitions whose events were deleted from the lake after their rollups were finalized."""
        return self.table("lake/retired_partitions", schemas.RETIRED_PARTITION_SCHEMA)

    @property
    def stage(self) -> ParquetStage:
        return ParquetStage(self.spark, self.path("stage"))

    @property
    def staged_rollups(self) -> Table:
        return self.table(
            f"stage/{ROLLUP_FOLDER}", schemas.STAGED_ROLLUP_SCHEMA, BY_PARTITION
        )

    @property
    def rollups(self) -> Table:
        return self.warehouse_table(
            ROLLUP_TABLE, schemas.WAREHOUSE_ROLLUP_SCHEMA, self.rollup_layout
        )

    @property
    def events_raw(self) -> Table:
        return self.warehouse_table(EVENTS_TABLE, schemas.PARTITIONED_EVENT_SCHEMA)

    @property
    def load_history(self) -> Table:
        """The load ledger, with one row per attempt to load a staged file."""
        return self.table("logs/load_history", schemas.LEDGER_ENTRY_SCHEMA)

    @property
    def run_log(self) -> RunLog:
        return RunLog(self.spark, self.path("logs/run_steps"))

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def table(
        self, name: str, schema: StructType, layout: PartitionLayout = FLAT
    ) -> Table:
        return Table(self.spark, self.path(name), schema, layout)

    def warehouse_table(
        self, name: str, schema: StructType, layout: PartitionLayout = FLAT
    ) -> Table:
        if not name.isidentifier():
            raise ValueError(f"{name!r} is not a table name")
        catalog_name = f"{self.database}.{name}" if self.database else None
        return Table(
            self.spark, self.path(f"warehouse/{name}"), schema, layout, catalog_name
        )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a derived warehouse table with `df` and read it back."""
        table = self.warehouse_table(name, schemas.columns(df.schema))
        table.overwrite(df)
        return table.read()

    def checked_origins(self, origins: Sequence[str] | None = None) -> list[str]:
        """Return the deduplicated origins, defaulting to all configured ones. Raise ValueError for unknown origins."""
        selected = list(dict.fromkeys(self.origins if origins is None else origins))
        unknown = [origin for origin in selected if origin not in self.origins]
        if unknown:
            raise ValueError(
                f"unknown origins {unknown}; configured are {list(self.origins)}"
            )
        return selected

    def origin_frame(self, origins: Sequence[str] | None = None) -> DataFrame:
        rows = [{schemas.ORIGIN: origin} for origin in self.checked_origins(origins)]
        return create_local_df(
            self.spark, rows, schemas.columns(event_origin=schemas.STRING)
        )
