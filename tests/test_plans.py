"""Tests for the physical plan properties that determine performance at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from tallyhour.execution import (
    get_rebalance_settings,
    materialize,
    new_scratch_path,
    session_settings,
)
from tallyhour.operators.lines import with_partition_columns
from tallyhour.partitions import HourRange
from tallyhour.period import Period
from tallyhour.plans.backfill import run_backfill
from tallyhour.queries.registry import QUERIES
from tests.support import (
    get_data_file_mtimes,
    write_landing_file,
    make_event,
    make_events_df,
    make_json_line,
    get_hourly_totals,
)


@pytest.fixture
def explain(capsys):
    def get_plan_text(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan_text


@pytest.fixture
def plan_of(spark, small_extract, explain):
    return lambda name: explain(QUERIES[name](spark, small_extract))


@pytest.fixture
def written_plans(explain, monkeypatch):
    """Capture the physical plan of every Parquet write during a test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        plans.append(explain(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return plans


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_rollup_prunes_columns_and_shuffles_only_partial_counts(plan_of):
    plan = plan_of("hourly_activity_rollup")
    assert re.findall(r"(\w+):", re.search("ReadSchema: struct<(.*)>", plan)[1]) == [
        "a_unique_identifier",
        "another_id",
        "event_type",
        "occurred_at",
        "event_origin",
    ]
    assert extract_operators(plan).count("Exchange") == 1 and "partial_count" in plan


@pytest.mark.parametrize(
    "name", ["missing_partitions", "rolling_active_identifiers", "weekly_retention"]
)
def test_time_range_filters_are_pushed_down(plan_of, name):
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(occurred_at", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "misfiled_events",
        "ingest_run_report",
        "payload_latency_rollup",
        "rollup_mapped_feed",
    ],
)
def test_json_is_parsed_once_per_row_without_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert plan.count("from_json(") == 1 and "Python" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "raw_field_drift",
        "payload_key_profile",
        "shred_payloads",
        "stage_and_load_rollups",
        "rebuild_rollups_with_quarantine",
    ],
)
def test_write_plans_use_no_python_udfs_or_caching(
    spark, awkward_extract, written_plans, name
):
    QUERIES[name](spark, awkward_extract)
    assert written_plans and not re.search(
        "Python|Arrow|InMemory", " ".join(extract_operators("".join(written_plans)))
    )


def test_quarantine_parses_json_once_with_broadcast_disabled(
    spark, awkward_extract, written_plans
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        QUERIES["quarantine_bad_lines"](spark, awkward_extract)
    assert "".join(written_plans).count("from_json(") == 1


def test_ingest_parses_and_writes_events_in_one_job(
    spark, awkward_extract, written_plans
):
    QUERIES["ingest_partitioned_events"](spark, awkward_extract)
    (plan,) = [plan for plan in written_plans if "occurred_at#" in plan]
    assert "from_json(" in plan and "InMemoryRelation" not in plan


def test_backfill_loads_new_partitions_without_shuffle(deployment, written_plans):
    hours = ["2024-01-05 10:00:00", "2024-01-05 11:00:00"]
    write_landing_file(
        deployment,
        "a.json.gz",
        [make_json_line(hour, identifier) for hour in hours for identifier in range(3)],
    )
    run_backfill(deployment, "2024-01-05-11:00")

    (load_plan,) = [
        plan
        for plan in written_plans
        if re.search(r"ReadSchema: .*_surrogate_key(?s:.*)target_hour#", plan)
    ]
    assert "Exchange" not in extract_operators(load_plan)
    assert (
        get_hourly_totals(deployment.rollups) == dict.fromkeys(hours, 3)
        and len(get_data_file_mtimes(deployment.rollups)) == 2
    )


def test_top_ten_limit_is_applied_before_shuffle(plan_of):
    assert (
        extract_operators(plan_of("top_identifiers_daily")).count("WindowGroupLimit")
        == 2
    )


def test_subtotals_do_not_shuffle_by_identifier_after_expansion(plan_of):
    after_expansion = plan_of("activity_subtotals").partition(") Generate")[2]
    assert after_expansion and not re.search(
        r"hashpartitioning\(.*a_unique_identifier", after_expansion
    )


def test_touched_and_period_reads_use_partition_pruning(spark, deployment, explain):
    events_df = with_partition_columns(
        make_events_df(
            spark, [make_event("2024-01-05 10:00"), make_event("2024-01-06 10:00")]
        )
    )
    deployment.lake.overwrite(events_df)
    touched_df = deployment.lake.read_touched(
        events_df.filter("occurred_at_date_utc = '2024-01-05'")
    )
    ten_years_df = Period(
        deployment, HourRange.of_keys("2014-01-01-00:00", "2024-01-05-12:00")
    ).events

    for df in (touched_df, ten_years_df):
        assert len(df.inputFiles()) == df.count() == 1
        assert "PartitionFilters" in explain(df) and "Filter" not in extract_operators(
            explain(df)
        )


def test_write_task_size_shrinks_only_for_small_inputs(spark):
    def get_task_megabytes(megabytes_per_core):
        num_rows = (
            (megabytes_per_core << 20) // 8 * spark.sparkContext.defaultParallelism
        )
        (size,) = get_rebalance_settings(spark.range(num_rows)).values()
        return int(size) >> 20

    assert [get_task_megabytes(size) for size in (1, 10, 10**6)] == [4, 10, 64]


def test_materialize_truncates_lineage_with_scratch_table(spark):
    root = new_scratch_path(spark, "probe").rpartition("/")[0]
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(f"{root}/numbers-" in file for file in files)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///scratch/"}, sparkContext=context
    )
    assert new_scratch_path(configured_session, "edges").startswith(
        "hdfs:///scratch/edges-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "edges")
