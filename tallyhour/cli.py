"""Run the hourly event rollup and related jobs.

Exits with 0 on success or when there is nothing to do, with 1 if a landing folder was rejected or
the job failed, and with 2 if the arguments are invalid. Every job can be rerun after an interruption.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhour.deployment import EVENTS_TABLE, ROLLUP_TABLE, Deployment
from tallyhour.partitions import FIRST_KEY, ORIGINS, Hour, HourRange
from tallyhour.period import Period
from tallyhour.plans import (
    backfill,
    compaction,
    hourly,
    ingest,
    loading,
    maintenance,
    retention,
    run_history,
    shredding,
    staging,
)
from tallyhour.queries.registry import QUERIES, get_query_description
from tallyhour.reports.live import REPORTS
from tallyhour.reports.schedule import get_run_status
from tallyhour.schemas import ORIGIN
from tallyhour.session import build_session
from tallyhour.sources.journal import recover
from tallyhour.sources.landing import Folder
from tallyhour.sources.stage import EVENT_FILE_PATTERN, ROLLUP_FILE_PATTERN
from tallyhour.sources.tables import BY_DAY, BY_PARTITION, FLAT
from tallyhour.streaming import jobs as streams

logger = logging.getLogger(__name__)

Options = argparse.Namespace

_PARTITION_LAYOUTS = {"partition": BY_PARTITION, "day": BY_DAY, "flat": FLAT}


def run_hour(deployment: Deployment, options: Options) -> list[Folder]:
    """Ingest, roll up and load the last complete hour before a partition key, for one origin."""
    delivery = hourly.run_hour(deployment, options.key, options.origin)
    return [delivery.folder] if delivery.rejected else []


def run_schedule(deployment: Deployment, options: Options) -> list[Folder]:
    """Run the hourly job for every complete hour that hasn't been processed yet."""
    return backfill.run_schedule(
        deployment, datetime.now(timezone.utc), options.first_key
    )


def run_backfill(deployment: Deployment, options: Options) -> list[Folder]:
    """Run the hourly job for all unfinished partitions in a key range."""
    return backfill.run_backfill(
        deployment,
        options.first_key,
        options.last_key,
        days_per_pass=options.days_per_pass,
    )


def catch_up(deployment: Deployment, options: Options) -> None:
    """Roll up, stage and load the unfinished partitions from the lake."""
    logger.info(
        "caught up on %d partitions",
        backfill.catch_up(deployment, _get_hour_range(options)),
    )


def refresh_stale(deployment: Deployment, options: Options) -> None:
    """Reprocess partitions that received events after their last run."""
    logger.info(
        "refreshed %d partitions",
        backfill.refresh_stale(deployment, _read_events(deployment, options)),
    )


def ingest_all(deployment: Deployment, options: Options) -> list[Folder]:
    """Ingest the entire landing bucket into the lake, overwriting each folder's previously ingested events."""
    return [
        delivery.folder
        for delivery in ingest.ingest_landing(deployment)
        if delivery.rejected
    ]


def ingest_files(deployment: Deployment, options: Options) -> None:
    """Ingest the given object keys under one origin, regardless of their location in the bucket."""
    delivery = ingest.ingest_files(deployment, options.keys, options.origin)
    if delivery.rejected:
        raise SystemExit(f"the list was rejected; {delivery.detail}")


def append_deliveries(deployment: Deployment, options: Options) -> None:
    """Append each new landing file to the lake exactly once and quarantine its invalid lines."""
    recent_landing = replace(deployment.landing, first_day=options.since)
    logger.info("added %d files", ingest.append_deliveries(deployment, recent_landing))


def stage(deployment: Deployment, options: Options) -> None:
    """Roll up the lake's events and export them to the stage."""
    staging.stage_rollups(deployment, _read_events(deployment, options))


def load(deployment: Deployment, options: Options) -> None:
    """Append new staged files to a warehouse table by column name, skipping invalid files entirely."""
    pattern = options.pattern or (
        EVENT_FILE_PATTERN if options.table == EVENTS_TABLE else ROLLUP_FILE_PATTERN
    )
    loading.load_stage(deployment, deployment.stage, pattern, options.table)


def replay(deployment: Deployment, options: Options) -> None:
    """Overwrite hours in the rollup table with counts recomputed from the lake."""
    maintenance.replay(deployment.rollups, _read_events(deployment, options))


def repair(deployment: Deployment, options: Options) -> None:
    """Replay only the hours whose total differs from the lake's."""
    logger.info(
        "repaired %d partitions",
        maintenance.repair(
            deployment.rollups, _read_events(deployment, options)
        ).count(),
    )


def upsert(deployment: Deployment, options: Options) -> None:
    """Upsert counts recomputed from the lake into the rollup table, keeping unmatched target rows."""
    action_counts = (
        maintenance.upsert(deployment, _read_events(deployment, options))
        .groupBy("merge_action")
        .count()
    )
    logger.info("merged: %s", dict(action_counts.collect()))


def rebuild(deployment: Deployment, options: Options) -> None:
    """Rebuild the entire rollup table from all valid lines in the landing bucket."""
    if not options.drop_other_origins:
        other_origin_row = (
            recover(deployment.rollups)
            .read()
            .filter(~F.col(ORIGIN).isin(*deployment.origins))
            .first()
        )
        if other_origin_row:
            raise SystemExit(
                f"the rows of {other_origin_row[ORIGIN]!r} would be lost; add it or pass --drop-other-origins"
            )
    maintenance.rebuild_rollups(deployment)


def compact(deployment: Deployment, options: Options) -> None:
    """Compact small files in the lake's partitions."""
    compaction.compact(deployment.lake, options.since)


def retire(deployment: Deployment, options: Options) -> None:
    """Finalize and validate the rollups before a cutoff date, then delete their events from the lake."""
    logger.info(
        "retired %d partitions",
        retention.retire_before(deployment, Hour.first_of(options.before).start),
    )


def erase(deployment: Deployment, options: Options) -> None:
    """Delete the rows of the given accounts from the lake and the rollup table."""
    for table in (deployment.lake, deployment.rollups):
        (erased_count,) = (
            retention.erase(table, options.identifiers)
            .agg(F.sum("rows_erased"))
            .first()
        )
        logger.info("erased %d rows from %s", erased_count or 0, table.path)


def shred(deployment: Deployment, options: Options) -> None:
    """Append the payloads of one complete day to the typed payload tables, once per origin."""
    hours = HourRange.of_days(options.day, options.day)
    for origin in deployment.origins:
        events = Period(replace(deployment, origins=[origin]), hours).events
        if not shredding.shred(deployment, f"{options.day}/{origin}", events):
            logger.info("%s of %s was added before", options.day, origin)


def status(deployment: Deployment, options: Options) -> None:
    """Print partition counts by origin and next pending step."""
    run_status = get_run_status(
        deployment.run_log.read(), deployment.origin_frame(), _get_hour_range(options)
    )
    for origin, next_step, count in sorted(
        run_status.groupBy(ORIGIN, "next_step").count().collect()
    ):
        print(f"{origin}\t{next_step}\t{count}")


def report(deployment: Deployment, options: Options) -> None:
    """Run an audit or an activity report on the deployment's tables."""
    _write_or_show(
        REPORTS[options.name](Period(deployment, _get_hour_range(options))), options
    )


def purge_canceled(deployment: Deployment, options: Options) -> None:
    """Count the canceled runs in the run log, and delete them if --apply is set."""
    count = run_history.purge_canceled(deployment.run_log, dry_run=not options.apply)
    logger.info("%s %d canceled runs", "purged" if options.apply else "found", count)


def compact_log(deployment: Deployment, options: Options) -> None:
    """Compact small files in the run log."""
    run_history.compact_log(deployment.run_log)


def stream_ingest(deployment: Deployment, options: Options) -> None:
    """Append landing files to the lake as they arrive."""
    streams.watch_bucket(deployment, options.every).awaitTermination()


def stream_load(deployment: Deployment, options: Options) -> None:
    """Append staged rollup files to the rollup table as they appear."""
    streams.watch_stage(deployment, every=options.every).awaitTermination()


def stream_rollup(deployment: Deployment, options: Options) -> None:
    """Aggregate incoming events directly into the rollup table, regardless of lateness."""
    streams.start_rollup(
        deployment, streams.read_event_stream(deployment), options.every
    ).awaitTermination()


def stream_dedup(deployment: Deployment, options: Options) -> None:
    """Maintain a deduplicated table of incoming events."""
    streams.start_dedup(
        deployment, streams.read_event_stream(deployment), options.every
    ).awaitTermination()


def stream_freshness(deployment: Deployment, options: Options) -> None:
    """Maintain a table that tracks the latest arrival and late events per origin and source."""
    events = streams.read_event_stream(deployment)
    streams.start_freshness(
        deployment, events, options.every, options.state_partitions
    ).awaitTermination()


def _get_hour_range(options: Options) -> HourRange:
    return HourRange.of_keys(options.first_key, options.last_key)


def _read_events(deployment: Deployment, options: Options) -> DataFrame:
    return retention.exclude_retired(
        deployment, Period(deployment, _get_hour_range(options)).events
    )


def _write_or_show(result: DataFrame, options: Options) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=80)


def _run_job(options: Options) -> int:
    spark = build_session(options.master)
    layout = _PARTITION_LAYOUTS[options.rollup_layout]
    landing = options.landing or f"{options.root}/landing"
    rejected = options.job(
        Deployment(
            spark, options.root, landing, options.origins, options.database, layout
        ),
        options,
    )
    for folder in rejected or []:
        logger.error(
            "%s has a bad line or an unreadable file and was rejected", folder.prefix
        )
    return 1 if rejected else 0


def _run_query(options: Options) -> int:
    _write_or_show(
        QUERIES[options.name](build_session(options.master), options.data), options
    )
    return 0


def _list_queries(options: Options) -> int:
    for name in QUERIES:
        print(f"{name}: {get_query_description(name)}")
    return 0


def _validate_partition_key(text: str) -> str:
    try:
        Hour.before_key(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return text


def build_parser() -> argparse.ArgumentParser:
    now = datetime.now(timezone.utc).strftime("%Y-%m-%d-%H:%M")
    parser = argparse.ArgumentParser(prog="tallyhour", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    session_args = argparse.ArgumentParser(add_help=False)
    session_args.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )

    deployment_args = argparse.ArgumentParser(add_help=False, parents=[session_args])
    deployment_args.add_argument(
        "--root", required=True, help="folder of the lake, stage, warehouse and logs"
    )
    deployment_args.add_argument(
        "--landing", help="the landing bucket (default: ROOT/landing)"
    )
    deployment_args.add_argument(
        "--origins", nargs="+", default=ORIGINS, help="the origins to work on"
    )
    deployment_args.add_argument(
        "--database", help="catalog database in which to register warehouse tables"
    )
    deployment_args.add_argument(
        "--rollup-layout",
        choices=_PARTITION_LAYOUTS,
        default="partition",
        help="folders of the rollup table",
    )

    range_args = argparse.ArgumentParser(add_help=False)
    range_args.add_argument(
        "--first-key",
        type=_validate_partition_key,
        default=FIRST_KEY,
        help="default: %(default)s",
    )
    range_args.add_argument(
        "--last-key", type=_validate_partition_key, default=now, help="default: now"
    )

    since_args = argparse.ArgumentParser(add_help=False)
    since_args.add_argument(
        "--since",
        type=date.fromisoformat,
        default=date.min,
        help="list no folder of an earlier day",
    )

    trigger_args = argparse.ArgumentParser(add_help=False)
    trigger_args.add_argument(
        "--every",
        help='an interval such as "5 minutes"; without it, stop when the input is used up',
    )

    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument("--output", help="new Parquet folder for the whole result")
    output_args.add_argument(
        "--rows",
        type=int,
        default=50,
        help="rows to show without --output (default: %(default)s)",
    )

    def add_job(
        name: str, job: Callable, *extra_parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name,
            parents=[deployment_args, *extra_parents],
            help=job.__doc__,
            description=job.__doc__,
        )
        command.set_defaults(run=_run_job, job=job)
        return command

    run_hour_parser = add_job("run-hour", run_hour)
    run_hour_parser.add_argument(
        "--key",
        type=_validate_partition_key,
        default=now,
        help="yyyy-MM-dd-HH:mm in UTC (default: now)",
    )
    run_hour_parser.add_argument("--origin", required=True)
    add_job("schedule", run_schedule).add_argument(
        "--first-key", type=_validate_partition_key, default=FIRST_KEY
    )
    add_job("backfill", run_backfill, range_args).add_argument(
        "--days-per-pass",
        type=int,
        default=backfill.DAYS_PER_PASS,
        help="days that are ingested and logged together (default: %(default)s)",
    )
    add_job("catch-up", catch_up, range_args)
    add_job("refresh-stale", refresh_stale, range_args)
    add_job("ingest", ingest_all)
    ingest_files_parser = add_job("ingest-files", ingest_files)
    ingest_files_parser.add_argument("--origin", required=True)
    ingest_files_parser.add_argument(
        "keys",
        nargs="*",
        metavar="KEY",
        help="an object's path below the landing bucket",
    )
    add_job("append", append_deliveries, since_args)
    add_job("stage", stage, range_args)
    load_parser = add_job("load", load)
    load_parser.add_argument(
        "--table", default=ROLLUP_TABLE, help="default: %(default)s"
    )
    load_parser.add_argument(
        "--pattern", help="regular expression for a file's whole path below the stage"
    )
    add_job("replay", replay, range_args)
    add_job("repair", repair, range_args)
    add_job("upsert", upsert, range_args)
    add_job("rebuild", rebuild).add_argument(
        "--drop-other-origins",
        action="store_true",
        help="go on although the table has origins beyond --origins",
    )
    add_job("compact", compact, since_args)
    add_job("retire", retire).add_argument(
        "--before", type=date.fromisoformat, required=True, help="yyyy-MM-dd in UTC"
    )
    add_job("erase", erase).add_argument(
        "identifiers", type=int, nargs="+", metavar="IDENTIFIER"
    )
    add_job("shred", shred).add_argument(
        "--day", type=date.fromisoformat, required=True, help="yyyy-MM-dd in UTC"
    )
    add_job("status", status, range_args)
    add_job("report", report, range_args, output_args).add_argument(
        "name", choices=REPORTS, metavar="NAME", help="%(choices)s"
    )
    add_job("purge-canceled", purge_canceled).add_argument(
        "--apply", action="store_true", help="rewrite the log"
    )
    add_job("compact-log", compact_log)
    add_job("stream-ingest", stream_ingest, trigger_args)
    add_job("stream-load", stream_load, trigger_args)
    add_job("stream-rollup", stream_rollup, trigger_args)
    add_job("stream-dedup", stream_dedup, trigger_args)
    add_job("stream-freshness", stream_freshness, trigger_args).add_argument(
        "--state-partitions", type=int, default=4
    )

    query_parser = commands.add_parser(
        "query",
        parents=[session_args, output_args],
        help="Run a report or job on an extract.",
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="folder with one Parquet dataset per table"
    )
    query_parser.set_defaults(run=_run_query)
    commands.add_parser(
        "queries", help="List the queries and their purposes."
    ).set_defaults(run=_list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    parser = build_parser()
    options = parser.parse_args(argv)
    if "origin" in options and options.origin not in options.origins:
        parser.error(
            f"unknown origin {options.origin!r}; configured are {', '.join(options.origins)}"
        )
    if "last_key" in options and options.last_key < options.first_key:
        parser.error("--last-key lies before --first-key")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhour").setLevel(logging.INFO)
    return options.run(options)
