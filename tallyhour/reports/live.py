"""Registry of reports that run on a deployment's tables. Each mirrors the extract query of the same name.

Most reports are limited to the hours of a period. Reports on records outside any period, such as
events with a null event time, and reports on the logs and the stage scan the full table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhour.deployment import ROLLUP_TABLE
from tallyhour.models.forecast import forecast_volume
from tallyhour.models.lapse import fit_lapse_model
from tallyhour.models.segments import segment_identifiers
from tallyhour.operators.linking import find_linked_groups
from tallyhour.operators.rollup import roll_up, roll_up_distinct
from tallyhour.operators.warehouse import (
    roll_up_daily,
    get_latest_loads,
    cast_rollup_columns,
)
from tallyhour.period import Period
from tallyhour.reports import (
    activity,
    audience,
    events,
    landing,
    payloads,
    schedule,
    stage,
    warehouse,
)
from tallyhour.schemas import WAREHOUSE_ROLLUP_SCHEMA
from tallyhour.sources.stage import ROLLUP_FILE_PATTERN


def _read_run_steps(period: Period) -> DataFrame:
    return period.deployment.run_log.read()


def _file_outcomes(period: Period) -> DataFrame:
    load_history = period.deployment.load_history.read()
    return stage.get_file_outcomes(
        period.deployment.stage,
        load_history,
        ROLLUP_FILE_PATTERN,
        ROLLUP_TABLE,
        WAREHOUSE_ROLLUP_SCHEMA,
    )


def _forecast(period: Period) -> DataFrame:
    """Forecast event volume for the two days after the period from the preceding four weeks."""
    training_start = period.last_days(28).hours.first
    return forecast_volume(
        period.last_days(30, before=-2).events, period.origins, training_start
    )


def _lapse_risk(period: Period) -> DataFrame:
    """Score lapse risk for the week after the period, using inactivity in its last week as the training label."""
    model = fit_lapse_model(
        period.last_days(28).events, period.last_days(21, before=7).hours
    )
    scoring_period = period.last_days(21)
    return model.score(scoring_period.events, scoring_period.hours)


def _rolling_active(period: Period) -> DataFrame:
    num_days = period.hours.last.day_number - period.hours.first.day_number + 1
    return activity.count_rolling_active(
        period.last_days(num_days + 27).events, period.origins, period.hours
    )


REPORTS: dict[str, Callable[[Period], DataFrame]] = {
    # Schedule
    "partition_grid": lambda period: schedule.get_due_partitions(
        period.origins, period.hours
    ),
    "missing_partitions": lambda period: schedule.find_outages(
        period.events, period.origins, period.hours
    ),
    "partition_run_status": lambda period: schedule.get_run_status(
        _read_run_steps(period), period.origins, period.hours
    ),
    "backfill_batches": lambda period: schedule.plan_backfill(
        _read_run_steps(period), period.events, period.origins, period.hours
    ),
    "stale_partitions": lambda period: schedule.find_stale_partitions(
        period.events, _read_run_steps(period)
    ).drop("hour"),
    "run_step_metrics": lambda period: schedule.compute_step_metrics(
        _read_run_steps(period)
    ),
    "hourly_volume_anomalies": lambda period: schedule.detect_volume_anomalies(
        period.events, period.origins, period.hours
    ),
    # Landing bucket and stage
    "ingest_run_report": lambda period: landing.dry_run_ingest(
        period.landing.as_extract(), period.hours
    ),
    "quarantine_bad_lines": lambda period: landing.find_invalid_lines(
        period.landing.as_extract(numbered=True)
    ),
    "raw_field_drift": lambda period: landing.detect_field_drift(
        period.landing.as_extract()
    ),
    "misfiled_events": lambda period: landing.find_misfiled_events(
        period.landing.as_extract()
    ),
    "redelivered_files": lambda period: landing.find_duplicate_files(
        period.landing.as_extract(numbered=True)
    ),
    "files_never_ingested": lambda period: landing.find_unlisted_objects(
        period.landing.objects(), period.origins
    ),
    "staged_file_outcomes": _file_outcomes,
    "staged_column_drift": lambda period: stage.detect_column_drift(
        period.deployment.stage, ROLLUP_FILE_PATTERN, WAREHOUSE_ROLLUP_SCHEMA
    ),
    "files_loaded_twice": lambda period: stage.find_duplicate_loads(
        period.deployment.load_history.read()
    ),
    # Lake
    "event_quality_profile": lambda period: events.profile_quality(
        period.deployment.lake.read()
    ),
    "hour_completeness": lambda period: events.compute_completeness(period.events),
    "approx_delay_percentiles": lambda period: events.compute_delay_percentiles(
        period.events
    ),
    "payload_key_profile": lambda period: payloads.profile_payload_keys(period.events),
    "deduplicated_rollup": lambda period: roll_up_distinct(period.events),
    "surrogate_key_collisions": lambda period: warehouse.find_key_collisions(
        roll_up(period.events)
    ),
    # Warehouse
    "warehouse_row_checks": lambda period: warehouse.count_invalid_rows(
        period.deployment.rollups.read()
    ),
    "reconcile_warehouse_to_lake": lambda period: warehouse.reconcile(
        period.events, period.rollups
    ),
    "load_restatements": lambda period: warehouse.find_restatements(period.rollups),
    "keep_latest_loads": lambda period: get_latest_loads(period.rollups),
    "typed_rollup_table": lambda period: cast_rollup_columns(period.rollups),
    "daily_activity_rollup": lambda period: roll_up_daily(period.rollups),
    # Activity
    "activity_subtotals": lambda period: activity.compute_subtotals(period.events),
    "top_identifiers_daily": lambda period: activity.get_top_identifiers(period.events),
    "rolling_active_identifiers": _rolling_active,
    "weekly_retention": lambda period: activity.compute_cohort_retention(period.events),
    "identifier_activity_summary": lambda period: activity.summarize_identifiers(
        period.events
    ),
    "activity_sessions": lambda period: activity.sessionize(period.events),
    "payload_latency_rollup": lambda period: payloads.roll_up_latency(period.events),
    "link_identifiers": lambda period: find_linked_groups(period.events),
    # Estimates and models
    "approx_active_identifiers": lambda period: audience.estimate_active_by_period(
        audience.build_hourly_sketches(period.events)
    ),
    "approx_heavy_identifiers": lambda period: audience.find_heavy_hitters(
        period.events
    ),
    "approx_origin_overlap": lambda period: audience.estimate_origin_overlap(
        period.events
    ),
    "hourly_volume_forecast": _forecast,
    "activity_segments": lambda period: segment_identifiers(period.events).members,
    "lapse_risk_model": _lapse_risk,
}
