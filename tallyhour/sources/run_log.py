"""The run log: one row for each step that a run executed on a partition."""

from __future__ import annotations

import logging
import secrets
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhour.execution import create_local_df
from tallyhour.schemas import BIGINT, RUN_LOG_ENTRY_SCHEMA, STRING, columns
from tallyhour.sources.folders import escape_glob
from tallyhour.sources.journal import recover
from tallyhour.sources.tables import Table, write_folders

SUCCESS = "SUCCESS"
FAILURE = "FAILURE"
CANCELED = "CANCELED"
SKIPPED = "SKIPPED"
# The partition was loaded before its hour ended, so it is still incomplete.
PROVISIONAL = "PROVISIONAL"

_RUN_SCHEMA = columns(
    run_id=BIGINT, partition_key=STRING, data_origin=STRING, target_hour=STRING
)

logger = logging.getLogger(__name__)


def new_run_id() -> int:
    return secrets.randbits(63)


@dataclass
class Step:
    """The values to log for a step, once per row of `runs`. Columns in `runs` override the other fields."""

    runs: DataFrame
    status: str = SUCCESS
    total_target_files: int | None = None
    location: str | None = None
    detail: str | None = None


@dataclass(frozen=True)
class RunLog:
    spark: SparkSession
    path: str

    @property
    def table(self) -> Table:
        return Table(self.spark, self.path, RUN_LOG_ENTRY_SCHEMA)

    def read(self) -> DataFrame:
        if not recover(self.table).location.exists():
            return create_local_df(self.spark, [], RUN_LOG_ENTRY_SCHEMA)
        return self.spark.read.schema(RUN_LOG_ENTRY_SCHEMA).parquet(
            escape_glob(self.path), recursiveFileLookup=True
        )

    def append(self, entries: DataFrame) -> None:
        """Append rows, matching columns by name. Each call uses its own folder, so concurrent runs don't conflict."""
        folder = f"{self.path}/{datetime.now(timezone.utc).date()}/{uuid.uuid4().hex}"
        write_folders(recover(self.table).as_stored(entries), folder, [])

    def new_run(self, **parameters: str) -> DataFrame:
        """Create a run row with a new id and optional `partition_key`, `data_origin` and `target_hour`."""
        return create_local_df(
            self.spark, [{"run_id": new_run_id(), **parameters}], _RUN_SCHEMA
        )

    @contextmanager
    def step(
        self, name: str, runs: DataFrame, location: str | None = None
    ) -> Iterator[Step]:
        """Time a block and log it on exit: as failed if it raises, or as canceled if it is interrupted."""
        step = Step(runs, location=location)
        started_at = datetime.now(timezone.utc)
        try:
            yield step
        except BaseException as error:
            status = FAILURE if isinstance(error, Exception) else CANCELED
            try:
                self._record(
                    name,
                    Step(runs, status, location=location, detail=repr(error)),
                    started_at,
                )
            except Exception:
                logger.exception("could not log the failure of step %s", name)
            raise
        self._record(name, step, started_at)

    def _record(self, name: str, step: Step, started_at: datetime) -> None:
        ended_at = datetime.now(timezone.utc)
        seconds = round((ended_at - started_at).total_seconds())
        logger.info(
            "%s: %s after %d s (%s)",
            name,
            step.status,
            seconds,
            step.detail or step.location,
        )
        values = {
            "step_name": name,
            "status": step.status,
            "started_at": started_at,
            "ended_at": ended_at,
            "total_target_files": step.total_target_files,
            "location": step.location,
            "detail": step.detail,
        }
        run_columns = step.runs.columns
        entries = step.runs.withColumns(
            {
                key: F.lit(value)
                for key, value in values.items()
                if key not in run_columns
            }
        )
        duration = F.when(F.col("status") != SKIPPED, seconds)
        self.append(entries.withColumn("query_duration_seconds", duration).coalesce(1))
