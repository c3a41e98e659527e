"""Hourly partitions. Each covers one UTC hour of one origin and is identified by the key of the run that follows it."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

# Event sources, the first scheduled partition key, and the maximum number of partitions per backfill run.
ORIGINS = ("prod-app", "something-else", "a-third-place", "why-not-a-fourth")
FIRST_KEY = "2024-01-01-01:00"
PARTITIONS_PER_RUN = 12

# Delay between the end of an hour and the start of its scheduled run.
RUN_DELAY_MINUTES = 15

_KEY = re.compile(r"(\d{4})-(\d\d)-(\d\d)-(\d\d):(\d\d)", re.ASCII)
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_ONE_HOUR = timedelta(hours=1)


@dataclass(frozen=True, order=True)
class Hour:
    """A UTC hour, represented as the number of hours since the Unix epoch."""

    number: int

    @classmethod
    def before_key(cls, partition_key: str) -> Hour:
        """Return the last complete hour before a `yyyy-MM-dd-HH:mm` key: 2024-01-05-00:20 gives 2024-01-04 23:00."""
        key_match = _KEY.fullmatch(partition_key or "")
        if not key_match:
            raise ValueError(
                f"partition key {partition_key!r} is not written as yyyy-MM-dd-HH:mm"
            )
        try:
            timestamp = datetime(*map(int, key_match.groups()), tzinfo=timezone.utc)
        except ValueError as error:
            raise ValueError(
                f"partition key {partition_key!r} is not a real date and time"
            ) from error
        return cls.last_ended(timestamp)

    @classmethod
    def last_ended(cls, as_of: datetime | None = None) -> Hour:
        """Return the last complete hour at `as_of`, which must be timezone-aware and defaults to now."""
        return cls(((as_of or datetime.now(timezone.utc)) - _EPOCH) // _ONE_HOUR - 1)

    @classmethod
    def first_of(cls, day: date) -> Hour:
        return cls((day - _EPOCH.date()).days * 24)

    def __add__(self, hours: int) -> Hour:
        return Hour(self.number + hours)

    def __sub__(self, hours: int) -> Hour:
        return Hour(self.number - hours)

    @property
    def start(self) -> datetime:
        return _EPOCH + self.number * _ONE_HOUR

    @property
    def day(self) -> date:
        return self.start.date()

    @property
    def day_number(self) -> int:
        return self.number // 24

    @property
    def text(self) -> str:
        return f"{self.day} {self.start.hour:02}:00:00"

    @property
    def key(self) -> str:
        """The partition key of the scheduled run for this hour."""
        next_hour = self + 1
        return f"{next_hour.day}-{next_hour.start.hour:02}:00"


@dataclass(frozen=True)
class HourRange:
    """An inclusive range of hours from `first` to `last`."""

    first: Hour
    last: Hour

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the range ends at {self.last.text}, before its start at {self.first.text}"
            )

    @classmethod
    def of_keys(cls, first_key: str, last_key: str) -> HourRange:
        return cls(Hour.before_key(first_key), Hour.before_key(last_key))

    @classmethod
    def of_days(cls, first_day: date, last_day: date) -> HourRange:
        return cls(Hour.first_of(first_day), Hour.first_of(last_day) + 23)


FIRST_HOUR = Hour.before_key(FIRST_KEY)
