"""Tests for event retention and account erasure."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhour.operators.lines import with_partition_columns
from tallyhour.plans import retention
from tallyhour.plans.compaction import compact
from tallyhour.plans.hourly import run_hour
from tallyhour.plans.retention import erase, retire_before
from tallyhour.schemas import HOUR, IDENTIFIER
from tallyhour.sources import journal, tables
from tallyhour.sources.tables import BY_DAY, BY_PARTITION, FLAT
from tests.support import (
    get_data_file_mtimes,
    write_landing_file,
    make_event,
    make_events_df,
    make_json_line,
    make_rollup_row,
    make_rollups_df,
    collect_row_counts,
    stopped_at,
    get_hourly_totals,
    parse_utc,
)

DAY_BEFORE = "2024-01-04 10:00:00"
TEN = "2024-01-05 10:00:00"
ELEVEN = "2024-01-05 11:00:00"
parametrize_layouts = pytest.mark.parametrize(
    "layout", [BY_PARTITION, BY_DAY, FLAT], ids=["by partition", "by day", "flat"]
)


def add_events(deployment, *events):
    with journal.changing(deployment.lake) as change:
        change.append(
            deployment.lake,
            with_partition_columns(make_events_df(deployment.spark, events)),
        )


def read_identifiers_from_all_files(deployment):
    identifiers = set()
    for path in Path(deployment.root).rglob("*.parquet"):
        with path.open("rb") as file:
            identifiers.update(pq.read_table(file).to_pydict().get(IDENTIFIER, []))
    return identifiers


@parametrize_layouts
def test_retention_rolls_up_and_deletes_hours_ended_by_cutoff(
    spark, deployment, layout
):
    deployment = replace(deployment, rollup_layout=layout)
    deployment.rollups.overwrite(
        make_rollups_df(spark, [make_rollup_row(TEN, 1), make_rollup_row(ELEVEN, 7)])
    )
    add_events(
        deployment,
        make_event(DAY_BEFORE),
        make_event(TEN),
        make_event(TEN),
        make_event(ELEVEN),
        make_event(None),
    )
    mtimes_before = get_data_file_mtimes(deployment.lake)

    assert retire_before(deployment, parse_utc("2024-01-05 11:59")) == 2

    assert get_hourly_totals(deployment.rollups) == {DAY_BEFORE: 1, TEN: 2, ELEVEN: 7}
    assert collect_row_counts(deployment.lake.read(), HOUR) == {
        (ELEVEN,): 1,
        (None,): 1,
    }
    assert get_data_file_mtimes(deployment.lake).items() < mtimes_before.items()
    assert retire_before(deployment, parse_utc("2024-01-05 11:59")) == 0


def test_events_are_counted_once_after_interrupted_deletion_and_late_arrival(
    deployment,
):
    add_events(deployment, make_event(DAY_BEFORE), make_event(TEN), make_event(TEN))
    # Staging the change takes three writes, and clearing each day takes one more.
    with stopped_at(tables, "write_unshuffled", call=5):
        retire_before(deployment, parse_utc("2024-01-06"))
    assert len(get_data_file_mtimes(deployment.lake)) == 1
    assert retire_before(deployment, parse_utc("2024-01-06")) == 0

    add_events(deployment, make_event(TEN))
    assert retire_before(deployment, parse_utc("2024-01-06")) == 1
    assert collect_row_counts(deployment.rollups.read(), HOUR, "event_count") == {
        (DAY_BEFORE, 1): 1,
        (TEN, 3): 1,
    }
    assert not get_data_file_mtimes(deployment.lake)


def test_retention_deletes_no_events_on_rollup_total_mismatch(deployment, monkeypatch):
    add_events(deployment, make_event(TEN), make_event(TEN, who=2))
    mtimes_before = get_data_file_mtimes(deployment.lake)
    original_roll_up = retention.roll_up
    monkeypatch.setattr(
        retention, "roll_up", lambda events_df: original_roll_up(events_df).limit(1)
    )

    with pytest.raises(RuntimeError, match="no event was deleted"):
        retire_before(deployment, parse_utc("2024-01-06"))
    assert (
        get_data_file_mtimes(deployment.lake) == mtimes_before
        and deployment.rollups.is_empty()
    )


def test_rerunning_expired_hour_preserves_counts(deployment):
    write_landing_file(deployment, "a.json.gz", [make_json_line(TEN)])
    run_hour(deployment, "2024-01-05-11:00", "prod-app")
    retire_before(deployment, parse_utc("2024-01-06"))
    run_hour(deployment, "2024-01-05-11:00", "prod-app")
    assert get_hourly_totals(deployment.rollups) == {TEN: 1}


def test_erasure_removes_account_from_all_files_after_crash_recovery(deployment):
    add_events(
        deployment,
        make_event(TEN, 5),
        make_event(TEN, 1, another_id=5),
        make_event(ELEVEN, 5),
        make_event(None, 5),
    )
    add_events(
        deployment,
        make_event(TEN, None),
        make_event(TEN, None),
        make_event(DAY_BEFORE, 1),
    )
    compact(deployment.lake)
    mtimes_before = get_data_file_mtimes(deployment.lake)

    with stopped_at(tables, "empty_folders", call=2):
        erase(deployment.lake, [5, 5, 99])
    assert set(collect_row_counts(erase(deployment.lake, [5, 99]), "rows_erased")) == {
        (0,)
    }

    assert collect_row_counts(deployment.lake.read(), HOUR, IDENTIFIER) == {
        (TEN, 1): 1,
        (TEN, None): 2,
        (DAY_BEFORE, 1): 1,
    }
    assert read_identifiers_from_all_files(deployment) == {1, None}
    assert (
        len(mtimes_before.items() & get_data_file_mtimes(deployment.lake).items()) == 1
    )


@parametrize_layouts
def test_rollup_erasure_matches_exact_decimal_identifier_string(
    spark, deployment, layout
):
    table = replace(deployment, rollup_layout=layout).rollups
    rows = [
        make_rollup_row(TEN, a_unique_identifier=identifier)
        for identifier in ("5", "5", "05", "5 ", None)
    ]
    table.overwrite(
        make_rollups_df(spark, [*rows, make_rollup_row(None, a_unique_identifier="5")])
    )

    assert collect_row_counts(erase(table, [5])) == {
        (TEN, "prod-app", 5, 2): 1,
        (None, "prod-app", 1, 1): 1,
    }
    assert collect_row_counts(table.read(), IDENTIFIER) == {
        ("05",): 1,
        ("5 ",): 1,
        (None,): 1,
    }
