"""Maintenance jobs that repair, refresh and clean up the lake and the warehouse."""

import math
from datetime import date, datetime, timezone
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhour.execution import create_local_df
from tallyhour.functions.times import (
    day_number,
    to_hour_number,
    format_hour,
    hour_to_timestamp,
)
from tallyhour.operators.joins import join_dimension
from tallyhour.operators.lines import with_partition_columns
from tallyhour.operators.rollup import ROLLUP_COLUMNS, roll_up_distinct
from tallyhour.operators.warehouse import (
    roll_up_daily,
    get_latest_loads,
    get_latest_per_grain,
    cast_rollup_columns,
)
from tallyhour.partitions import FIRST_HOUR, Hour
from tallyhour.plans.compaction import ROWS_PER_FILE, compact
from tallyhour.plans.ingest import append_deliveries
from tallyhour.plans.maintenance import (
    merge_batch,
    rebuild_rollups,
    repair,
    replay,
    upsert,
)
from tallyhour.plans.retention import erase, retire_before
from tallyhour.plans.shredding import get_payload_catalog, shred
from tallyhour.queries import sql_parts as sql
from tallyhour.queries.extract import Extract
from tallyhour.reports.warehouse import (
    count_rows_by_partition,
    join_partition_metrics,
    compute_table_totals,
)
from tallyhour.schemas import (
    BIGINT,
    HOUR,
    INT,
    ORIGIN,
    STAGED_ROLLUP_SCHEMA,
    RUN_TIMESTAMP,
    columns,
)
from tallyhour.sources.tables import BY_DAY, BY_PARTITION, Table, write_unshuffled


def rebuild_rollups_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the rollup table from all valid landing lines, quarantining invalid ones."""
    extract = Extract(spark, data_dir)
    deployment = extract.trial(rollup_layout=BY_DAY)
    rebuild_rollups(deployment, extract.landing)
    return deployment.rollups.read().select(*ROLLUP_COLUMNS)


REBUILD_ROLLUPS_WITH_QUARANTINE_SQL = (
    f"WITH {sql.LANDING_CTE} {sql.build_rollup_query('good', 'DECIMAL(38, 0)')}"
)


def replay_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all scheduled hours into the existing rollup table and return it with new rows flagged as `replayed`."""
    extract = Extract(spark, data_dir)
    table = extract.trial().rollups
    table.overwrite(extract["warehouse_rollups"])
    run_timestamp = replay(
        table,
        extract.events.filter(F.col("occurred_at") >= hour_to_timestamp(FIRST_HOUR)),
    )
    return table.read().select(
        *ROLLUP_COLUMNS,
        F.col(RUN_TIMESTAMP).eqNullSafe(run_timestamp).alias("replayed"),
    )


REPLAY_PARTITIONS_SQL = f"""
WITH {sql.LAKE_CTE}, scheduled AS (FROM lake WHERE occurred >= TIMESTAMP '2024-01-01'),
fresh AS ({sql.build_rollup_query("scheduled", "DECIMAL(38, 0)")})
SELECT *, true AS replayed FROM fresh
UNION ALL
SELECT {sql.ROLLUP_COLUMNS}, false FROM warehouse_rollups ANTI JOIN fresh USING (occurred_at_hour_utc, event_origin)"""


def repair_warehouse_from_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay only the (hour, origin) partitions whose totals differ from the lake's, and return the rollup table."""
    extract = Extract(spark, data_dir)
    table = extract.trial(rollup_layout=BY_DAY).rollups
    table.overwrite(extract["warehouse_rollups"])
    repair(table, extract.events)
    return table.read().select(*ROLLUP_COLUMNS)


REPAIR_WAREHOUSE_FROM_LAKE_SQL = f"""
WITH {sql.LAKE_CTE}, fresh AS ({sql.build_rollup_query("lake", "DECIMAL(38, 0)")}),
wrong AS (
    SELECT occurred_at_hour_utc, event_origin, sum(event_count) FROM fresh GROUP BY ALL
    EXCEPT
    SELECT occurred_at_hour_utc, event_origin, sum(event_count) FROM warehouse_rollups GROUP BY ALL)
SELECT * FROM fresh SEMI JOIN wrong USING (occurred_at_hour_utc, event_origin)
UNION ALL
SELECT {sql.ROLLUP_COLUMNS} FROM warehouse_rollups ANTI JOIN wrong USING (occurred_at_hour_utc, event_origin)"""


def upsert_rollups_on_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the table on its grain, upsert the lake's rollup, and return each row with its merge action."""
    extract = Extract(spark, data_dir)
    deployment = extract.trial(rollup_layout=BY_DAY)
    deployment.rollups.overwrite(get_latest_per_grain(extract["warehouse_rollups"]))
    return upsert(deployment, extract.events)


UPSERT_ROLLUPS_ON_GRAIN_SQL = f"""
WITH {sql.LAKE_CTE}, sides AS (
    SELECT {sql.GRAIN}, event_count AS n, 'source' AS side FROM ({sql.build_rollup_query("lake", "DECIMAL(38, 0)")})
    UNION ALL
    SELECT {sql.GRAIN}, event_count, 'target' FROM warehouse_rollups
    QUALIFY row_number() OVER (
        PARTITION BY {sql.GRAIN} ORDER BY _pipeline_received_at DESC NULLS LAST, event_count DESC NULLS LAST) = 1),
paired AS (
    SELECT {sql.GRAIN}, max(n) FILTER (side = 'source') AS fresh, max(n) FILTER (side = 'target') AS previous_count,
        bool_or(side = 'target') AS existed
    FROM sides GROUP BY ALL)
SELECT {sql.GRAIN}, coalesce(fresh, previous_count) AS event_count, previous_count,
    CASE WHEN NOT existed THEN 'inserted' WHEN fresh IS NULL THEN 'kept'
        WHEN fresh = previous_count THEN 'unchanged' ELSE 'updated' END AS merge_action
FROM paired"""


def merge_late_events(
    spark: SparkSession,
    data_dir: str,
    batch_starts: tuple[date, ...] = (date(2024, 1, 15), date(2024, 1, 22)),
) -> DataFrame:
    """Write a base rollup of events received before `batch_starts[0]`, then merge each later batch incrementally.

    Returns the final table, where `base_count` is each row's count before the incremental merges.
    """
    extract = Extract(spark, data_dir)
    table = extract.trial().warehouse_table(
        "running_rollup", columns(STAGED_ROLLUP_SCHEMA, base_count=BIGINT), BY_PARTITION
    )
    received_before = [
        F.col("received_at") < hour_to_timestamp(Hour.first_of(day))
        for day in batch_starts
    ] + [F.lit(True)]

    merge_batch(
        table,
        "base",
        extract.events.filter(received_before[0]),
        also_count_in="base_count",
    )
    for day, before_start, before_end in zip(
        batch_starts, received_before, received_before[1:]
    ):
        merge_batch(
            table, f"from-{day}", extract.events.filter(~before_start & before_end)
        )
    return table.read().select(*ROLLUP_COLUMNS, "base_count")


MERGE_LATE_EVENTS_SQL = f"""
WITH {sql.LAKE_CTE} {sql.build_rollup_query("lake", extra=", count(*) FILTER (received < TIMESTAMP '2024-01-15') AS base_count")}"""


def append_deliveries_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landing files to a lake of existing events and return partition row counts before and after."""
    extract = Extract(spark, data_dir)
    deployment = extract.trial()
    deployment.lake.overwrite(with_partition_columns(extract.events))
    append_deliveries(deployment, extract.landing)
    count_exprs = F.count("file_id").alias("rows_added"), F.count("*").alias(
        "rows_after"
    )
    return join_partition_metrics(
        _count_rows_before(extract.events),
        deployment.lake.read().groupBy(HOUR, ORIGIN).agg(*count_exprs),
    )


APPEND_DELIVERIES_TO_LAKE_SQL = f"""
WITH {sql.LAKE_CTE}, {sql.LANDING_CTE}
SELECT {sql.hour_text("occurred")} AS occurred_at_hour_utc, event_origin,
    count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_added, count(*) AS rows_after
FROM (SELECT occurred, event_origin, false AS added FROM lake UNION ALL SELECT occurred, event_origin, true FROM good)
GROUP BY ALL"""


def retire_old_events(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 1, 17, tzinfo=timezone.utc),
) -> DataFrame:
    """Finalize the rollups for hours before `cutoff`, delete their events, and return per-partition counts."""
    extract = Extract(spark, data_dir)
    deployment = extract.trial()
    deployment.lake.overwrite(with_partition_columns(extract.events))
    retire_before(deployment, cutoff)
    metrics_after = count_rows_by_partition(
        deployment.lake.read(), "rows_after"
    ), compute_table_totals(deployment.rollups.read())
    return join_partition_metrics(_count_rows_before(extract.events), *metrics_after)


RETIRE_OLD_EVENTS_SQL = f"""
WITH {sql.LAKE_CTE}, grains AS (
    SELECT {sql.hour_text("occurred")} AS occurred_at_hour_utc, event_origin, a_unique_identifier, another_id,
        event_type, coalesce(occurred < TIMESTAMP '2024-01-17', false) AS retired, count(*) AS events
    FROM lake GROUP BY ALL)
SELECT occurred_at_hour_utc, event_origin, sum(events)::BIGINT AS rows_before,
    sum(if(retired, 0, events))::BIGINT AS rows_after, count(*) FILTER (retired) AS table_rows,
    sum(if(retired, events, 0))::DECIMAL(38, 0) AS table_events
FROM grains GROUP BY ALL"""


def erase_identifiers(
    spark: SparkSession,
    data_dir: str,
    identifiers: tuple[int, ...] = (5203, 8025, 9999),
) -> DataFrame:
    """Delete rows for `identifiers` from the lake and the rollup table, and return deletion counts per partition."""
    extract = Extract(spark, data_dir)
    deployment = extract.trial()
    deployment.lake.overwrite(with_partition_columns(extract.events))
    deployment.rollups.overwrite(extract["warehouse_rollups"])

    def erase_and_report(store_name: str, table: Table) -> DataFrame:
        erased_counts = erase(table, identifiers)
        return join_partition_metrics(
            erased_counts, count_rows_by_partition(table.read(), "rows_after")
        ).select(F.lit(store_name).alias("store"), "*")

    return erase_and_report("lake", deployment.lake).union(
        erase_and_report("warehouse", deployment.rollups)
    )


ERASE_IDENTIFIERS_SQL = f"""
WITH {sql.LAKE_CTE}, held AS (
    SELECT 'lake' AS store, {sql.hour_text("occurred")} AS occurred_at_hour_utc, event_origin,
        a_unique_identifier::VARCHAR AS account FROM lake
    UNION ALL
    SELECT 'warehouse', occurred_at_hour_utc, event_origin, a_unique_identifier FROM warehouse_rollups)
SELECT store, occurred_at_hour_utc, event_origin, count(*) AS rows_before,
    count(*) FILTER (account IN ('5203', '8025', '9999')) AS rows_erased, rows_before - rows_erased AS rows_after
FROM held GROUP BY store, occurred_at_hour_utc, event_origin"""


def _count_rows_before(events: DataFrame) -> DataFrame:
    hourly_counts = events.groupBy(
        to_hour_number("occurred_at").alias("hour"), ORIGIN
    ).count()
    return hourly_counts.select(
        format_hour(F.col("hour")).alias(HOUR),
        ORIGIN,
        F.col("count").alias("rows_before"),
    )


def compact_event_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the file layout of daily ingests, compact the lake, and return file counts per partition."""
    extract = Extract(spark, data_dir)
    lake = extract.trial().lake
    _write_by_arrival_day(lake, extract.events)
    files_before = compact(lake).select(
        HOUR, ORIGIN, F.col("file_count").alias("files_before")
    )

    per_file = lake.scan(with_files=True).groupBy(
        HOUR, ORIGIN, "file_name", day_number("received_at").alias("day")
    )
    count_exprs = (
        F.sum("count").alias("row_count"),
        F.count_distinct("day").alias("arrival_days"),
        F.count_distinct("file_name").alias("files_after"),
    )
    report = lake.with_folder_values(
        join_partition_metrics(
            files_before, per_file.count().groupBy(HOUR, ORIGIN).agg(*count_exprs)
        )
    )
    return report.select(
        HOUR, ORIGIN, "row_count", "arrival_days", "files_before", "files_after"
    )


def _write_by_arrival_day(lake: Table, events: DataFrame) -> None:
    """Write a new lake in one job, using separate tasks, and therefore separate files, for each arrival day."""
    dated_events = with_partition_columns(events).withColumn(
        "day", day_number("received_at")
    )
    daily_counts = sorted(dated_events.groupBy("day").count().collect())
    rows_per_core = (
        sum(count for _, count in daily_counts)
        / lake.spark.sparkContext.defaultParallelism
    )
    task_counts = [
        math.ceil(count / min(rows_per_core, ROWS_PER_FILE))
        for _, count in daily_counts
    ]
    task_offsets = accumulate(task_counts, initial=0)
    task_ranges = [
        {"day": day, "tasks": count, "first_task": offset}
        for (day, _), count, offset in zip(daily_counts, task_counts, task_offsets)
    ]

    tasks_by_day = create_local_df(
        lake.spark, task_ranges, columns(day=BIGINT, tasks=INT, first_task=INT)
    )
    partition_id = F.col("first_task") + F.pmod(
        F.hash(F.monotonically_increasing_id()), "tasks"
    )
    repartitioned = join_dimension(dated_events, tasks_by_day, ["day"]).repartitionById(
        max(sum(task_counts), 1), partition_id
    )
    write_unshuffled(lake.as_stored(repartitioned), lake.path, lake.layout.folders)


def keep_latest_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a deduplicated copy of the append-only rollup table with each partition's latest load."""
    extract = Extract(spark, data_dir)
    return extract.trial().publish(
        "latest_rollups", get_latest_loads(extract["warehouse_rollups"])
    )


KEEP_LATEST_LOADS_SQL = f"WITH {sql.LATEST_LOADS_CTE} SELECT * FROM latest"


def typed_rollup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the rollup table with string columns cast to dates, timestamps and integers."""
    extract = Extract(spark, data_dir)
    return extract.trial().publish(
        "typed_rollups", cast_rollup_columns(extract["warehouse_rollups"])
    )


def _parse_timestamp_sql(text: str) -> str:
    return sql.when_matches_date(
        text, f" {sql.TIME_PATTERN}", f"try_cast({text} AS TIMESTAMP)"
    )


def _parse_bigint_sql(text: str) -> str:
    return sql.when_matches(text, "-?[0-9]+", f"try_cast({text} AS BIGINT)")


TYPED_ROLLUP_TABLE_SQL = f"""
WITH typed AS (
    SELECT {sql.when_matches_date("day", f"( {sql.TIME_PATTERN})?", "try_cast(day[:10] AS DATE)")} AS occurred_date,
        {sql.to_timestamptz(_parse_timestamp_sql("hour"))} AS occurred_hour,
        {_parse_bigint_sql("account")} AS a_unique_identifier, {_parse_bigint_sql("device")} AS another_id,
        event_type, try_cast(events AS BIGINT) AS event_count, event_origin,
        {sql.to_timestamptz(_parse_timestamp_sql("stamp"))} AS stamped_at,
        list_count([day, hour, account, device, events::VARCHAR, stamp]) AS given
    FROM warehouse_rollups AS renamed(day, hour, account, device, event_type, events, event_origin, stamp))
SELECT * EXCLUDE (given),
    (given - list_count([occurred_date::VARCHAR, occurred_hour::VARCHAR, stamped_at::VARCHAR])
        - list_count([a_unique_identifier, another_id, event_count]))::INTEGER AS failed_conversions
FROM typed"""


def daily_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return daily totals of the rollup table without double-counting replayed hours."""
    extract = Extract(spark, data_dir)
    return extract.trial().publish(
        "daily_activity", roll_up_daily(extract["warehouse_rollups"])
    )


DAILY_ACTIVITY_ROLLUP_SQL = f"""
WITH {sql.LATEST_LOADS_CTE}
SELECT left(occurred_at_date_utc, 10) AS activity_date, a_unique_identifier, another_id, event_type, event_origin,
    coalesce(sum(event_count), 0)::DECIMAL(38, 0) AS event_count, count(DISTINCT occurred_at_hour_utc) AS active_hours
FROM latest GROUP BY ALL"""


def deduplicated_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly rollup with deduplicated event counts and raw counts that include redeliveries."""
    return roll_up_distinct(Extract(spark, data_dir).events)


DEDUPLICATED_ROLLUP_SQL = f"""
WITH {sql.LAKE_CTE}, once AS (SELECT * EXCLUDE (received_at, received), count(*) AS deliveries FROM lake GROUP BY ALL)
{sql.build_rollup_query("once", extra=", sum(deliveries)::BIGINT AS delivery_count")}"""


def shred_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shred the payloads into one typed table per event type and return the column catalog for those tables."""
    extract = Extract(spark, data_dir)
    deployment = extract.trial()
    shred(deployment, "extract", extract.events)
    return get_payload_catalog(deployment).read()
