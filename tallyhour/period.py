"""Read a deployment's data for a range of hours."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhour.deployment import Deployment
from tallyhour.partitions import HourRange
from tallyhour.schemas import HOUR, ORIGIN
from tallyhour.sources.journal import require_no_pending_rewrite
from tallyhour.sources.landing import LandingBucket
from tallyhour.sources.tables import Table


@dataclass(frozen=True)
class Period:
    """A view of the configured origins over `hours`. Reads only list the folders of days within the range."""

    deployment: Deployment
    hours: HourRange

    def last_days(self, num_days: int, before: int = 0) -> Period:
        """Return a period of `num_days` full days, ending `before` days earlier than this period's last day."""
        last_day = self.hours.last.day - timedelta(before)
        return replace(
            self, hours=HourRange.of_days(last_day - timedelta(num_days - 1), last_day)
        )

    @property
    def origins(self) -> DataFrame:
        return self.deployment.origin_frame()

    @property
    def landing(self) -> LandingBucket:
        return replace(
            self.deployment.landing,
            first_day=self.hours.first.day,
            last_day=self.hours.last.day,
        )

    @property
    def events(self) -> DataFrame:
        return self._rows_of(self.deployment.lake)

    @property
    def rollups(self) -> DataFrame:
        return self._rows_of(self.deployment.rollups)

    def _rows_of(self, table: Table) -> DataFrame:
        first, last = self.hours.first, self.hours.last
        df = require_no_pending_rewrite(table).read_days(first.day, last.day)
        return df.filter(
            F.col(HOUR).between(first.text, last.text)
            & F.col(ORIGIN).isin(*self.deployment.origins)
        )
