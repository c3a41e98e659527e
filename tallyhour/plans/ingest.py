"""Step 1: ingest landing files into the lake as typed events.

Each file is parsed once. A single job writes its lines to a temporary folder next to the lake,
already partitioned and split by validation result (`verdict`), so committing them only moves files.
The `ingested_files` manifest tracks each file's version and the partitions containing its events.
A rerun therefore reads only new or modified files, and rewrites only the partitions affected by
modified or deleted files.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhour.deployment import Deployment
from tallyhour.execution import create_local_df, session_settings
from tallyhour.operators.joins import join_dimension
from tallyhour.operators.lines import (
    BLANK,
    GOOD,
    to_events,
    is_bad,
    is_good,
    parse_lines,
)
from tallyhour.schemas import (
    BIGINT,
    DATE,
    HOUR,
    IDENTIFIER,
    LAKE_EVENT_SCHEMA,
    LANDING_FILE_SCHEMA,
    ORIGIN,
    STRING,
    columns,
)
from tallyhour.sources.files import StoredFile, build_listing_df
from tallyhour.sources.journal import Change, changing
from tallyhour.sources.landing import (
    FOLDER,
    READ_SETTINGS,
    Folder,
    Landing,
    LandingBucket,
    build_file_df,
    file_row,
)
from tallyhour.sources.run_log import FAILURE, SKIPPED, SUCCESS, new_run_id
from tallyhour.sources.tables import PartitionLayout, Table, write_folders

_FILE_KEY_COLUMNS = [ORIGIN, "object_key"]

_DELIVERY_FOLDER_SCHEMA = columns(
    event_origin=STRING, folder_day=STRING, delivery=STRING
)
_CLASSIFIED_LINE_SCHEMA = columns(LAKE_EVENT_SCHEMA, delivery=STRING, verdict=STRING)
_VERDICT_PARTITION_COLUMNS = ("delivery", "verdict", DATE, HOUR, ORIGIN)
_VERDICT_LAYOUT = PartitionLayout(
    _VERDICT_PARTITION_COLUMNS,
    lambda: [F.col(name) for name in _VERDICT_PARTITION_COLUMNS],
)

_OUTCOME_SCHEMA = columns(
    event_origin=STRING,
    occurred_at_date_utc=STRING,
    status=STRING,
    total_target_files=BIGINT,
    location=STRING,
    detail=STRING,
)


@dataclass
class Delivery:
    """Files from a `folder` or an explicit list that are accepted or rejected as a unit, with any validation errors."""

    origin: str
    files: Sequence[StoredFile]
    folder: Folder | None = None
    bad_lines: dict[str, int] = field(default_factory=dict)
    unreadable_file: str | None = None

    @property
    def rejected(self) -> bool:
        return bool(self.bad_lines or self.unreadable_file)

    @property
    def status(self) -> str:
        if not self.files:
            return SKIPPED
        return FAILURE if self.rejected else SUCCESS

    @property
    def detail(self) -> str | None:
        if self.unreadable_file:
            return f"unreadable: {self.unreadable_file}"
        if self.bad_lines:
            return "bad lines: " + ", ".join(
                f"{count} {reason}" for reason, count in sorted(self.bad_lines.items())
            )
        return None if self.files else "no files"


def build_outcome_df(spark: SparkSession, deliveries: Sequence[Delivery]) -> DataFrame:
    """Build a DataFrame of folder outcomes by origin and date, using the run log's column names."""
    values = [
        (
            delivery.origin,
            str(delivery.folder.day),
            delivery.status,
            len(delivery.files),
            delivery.folder.prefix,
            delivery.detail,
        )
        for delivery in deliveries
    ]
    return create_local_df(
        spark,
        [dict(zip(_OUTCOME_SCHEMA.names, row)) for row in values],
        _OUTCOME_SCHEMA,
    )


def ingest_folders(
    deployment: Deployment, folders: Sequence[Folder], as_of: datetime | None = None
) -> list[Delivery]:
    """Sync the lake with each folder's valid lines, partitioned by event time.

    Events from other folders are preserved, even in shared partitions. A folder with an invalid
    line or an unreadable file is rejected entirely, and an empty folder is skipped; neither changes
    any data or blocks the other folders. If `as_of` is set, files written after it are ignored.
    """
    files_by_folder = deployment.landing.list_folders(folders, as_of)
    deliveries = [
        Delivery(folder.origin, files, folder)
        for folder, files in files_by_folder.items()
    ]
    non_empty_deliveries = [delivery for delivery in deliveries if delivery.files]
    if non_empty_deliveries and not _ingest(deployment, non_empty_deliveries):
        # Retry individually so that another unreadable file only fails its own folder.
        for delivery in non_empty_deliveries:
            if not delivery.rejected:
                _ingest(deployment, [delivery])
    return deliveries


def ingest_landing(deployment: Deployment) -> list[Delivery]:
    """Ingest every folder in the landing bucket and log the outcomes."""
    run_log = deployment.run_log
    with run_log.step("ingest", run_log.new_run(), deployment.lake.path) as step:
        deliveries = ingest_folders(deployment, deployment.landing.folders())
        if deliveries:
            runs = build_outcome_df(deployment.spark, deliveries).withColumnRenamed(
                ORIGIN, "data_origin"
            )
            step.runs = runs.withColumn("run_id", F.lit(new_run_id()))
        else:
            step.status, step.total_target_files, step.detail = SKIPPED, 0, "no files"
    return deliveries


def ingest_files(
    deployment: Deployment, object_keys: Sequence[str], origin: str
) -> Delivery:
    """Ingest the given objects for `origin`, regardless of their location in the bucket, and log the outcome.

    No other objects are read. An invalid line or an unreadable file rejects the whole list, and an
    empty list is skipped. Ingestion is idempotent per file and origin, across all jobs.
    """
    deployment.checked_origins([origin])
    run_log = deployment.run_log
    with run_log.step(
        "ingest", run_log.new_run(data_origin=origin), deployment.lake.path
    ) as step:
        delivery = Delivery(origin, deployment.landing.look_up(object_keys))
        if delivery.files:
            _ingest(deployment, [delivery])
        step.status, step.total_target_files, step.detail = (
            delivery.status,
            len(delivery.files),
            delivery.detail,
        )
    return delivery


def append_deliveries(deployment: Deployment, landing: Landing | None = None) -> int:
    """Append the landing files that haven't been ingested yet, and return the file count.

    The write is append-only, so a late-arriving event adds one small file and never overwrites its
    partition. Events, quarantined lines and manifest entries are committed together.
    """
    landing = landing or deployment.landing
    manifest = deployment.ingested_files
    with changing(deployment.lake) as change:
        listing = landing.files()
        new_files = change.keep(
            listing.join(manifest.read_touched(listing), _FILE_KEY_COLUMNS, "left_anti")
        )
        file_count = new_files.count()
        if file_count:
            classified_lines = append_lines(
                deployment, change, landing.lines(new_files)
            )
            change.append(manifest, _with_file_stats(new_files, classified_lines))
    return file_count


def append_lines(deployment: Deployment, change: Change, lines: DataFrame) -> DataFrame:
    """Append valid landing lines to the lake and invalid ones to quarantine as part of `change`, and return both."""
    temp_dir = change.new_folder()
    classified_lines = _write_by_verdict(
        lines.withColumn("delivery", F.lit(0)), temp_dir
    )
    change.move_in(deployment.lake, _valid_events_path(temp_dir, 0))
    quarantine_renames = {
        "verdict": "reason",
        IDENTIFIER: "line_no",
        "raw": "line_text",
    }
    change.append(
        deployment.quarantine,
        classified_lines.filter(is_bad())
        .withColumnsRenamed(quarantine_renames)
        .hint("rebalance"),
    )
    return classified_lines


def _ingest(deployment: Deployment, deliveries: Sequence[Delivery]) -> bool:
    """Ingest a single file list or a batch of folders, recording any errors on each delivery.

    A file that cannot be fully read fails the Spark job. In that case, no data changes and False is returned.
    """
    with changing(
        deployment.lake, origins={delivery.origin for delivery in deliveries}
    ) as change:
        new_files, stale_files = _diff_ingested_files(deployment, deliveries)
        temp_dir = change.new_folder()
        classified_lines = (
            _parse_new_files(deployment.landing, deliveries, new_files, temp_dir)
            if any(new_files)
            else None
        )
        if any(delivery.unreadable_file for delivery in deliveries):
            return False
        accepted_indices = [
            index
            for index, delivery in enumerate(deliveries)
            if delivery.status == SUCCESS
        ]

        def build_accepted_file_df(files: Sequence[Sequence[StoredFile]]) -> DataFrame:
            return build_file_df(
                deployment.spark,
                [
                    (deliveries[index].origin, files[index])
                    for index in accepted_indices
                ],
            )

        if any(stale_files[index] for index in accepted_indices):
            _remove_ingested_files(
                deployment, change, build_accepted_file_df(stale_files)
            )
        if any(new_files[index] for index in accepted_indices):
            for index in accepted_indices:
                change.move_in(deployment.lake, _valid_events_path(temp_dir, index))
            change.append(
                deployment.ingested_files,
                _with_file_stats(build_accepted_file_df(new_files), classified_lines),
            )
    return True


def _diff_ingested_files(
    deployment: Deployment, deliveries: Sequence[Delivery]
) -> tuple[list[list[StoredFile]], list[list[StoredFile]]]:
    """Return, per delivery, the files to read and the previously ingested files whose events must be deleted."""
    manifest = deployment.ingested_files
    ingested_by_folder = defaultdict(dict)
    if not manifest.is_empty():
        # All files in a folder share one manifest partition, so the first file is enough to locate it.
        rows = (
            file_row(file, delivery.origin)
            for delivery in deliveries
            for file in delivery.files[: 1 if delivery.folder else None]
        )
        folder_keys = {(row[ORIGIN], row["folder_day"]) for row in rows}
        partitions = create_local_df(
            deployment.spark,
            [dict(zip(FOLDER, folder_key)) for folder_key in folder_keys],
            LANDING_FILE_SCHEMA,
        )
        version_columns = "object_key", "size_bytes", F.unix_millis("last_modified")
        for origin, day, bad_line_count, *file in (
            manifest.read_touched(partitions)
            .select(*FOLDER, "bad_lines", *version_columns)
            .collect()
        ):
            ingested_by_folder[origin, day][StoredFile(*file)] = bad_line_count

    new_files, stale_files = [], []
    for delivery in deliveries:
        if delivery.folder:
            ingested = ingested_by_folder[delivery.origin, str(delivery.folder.day)]
        else:
            object_keys = {file.key for file in delivery.files}
            ingested = {
                file: bad_line_count
                for files in ingested_by_folder.values()
                for file, bad_line_count in files.items()
                if file.key in object_keys
            }
        # Files appended with quarantined lines have not passed this stricter validation, so they are read again.
        unchanged = {file for file in delivery.files if ingested.get(file) == 0}
        new_files.append([file for file in delivery.files if file not in unchanged])
        stale_files.append([file for file in ingested if file not in unchanged])
    return new_files, stale_files


def _parse_new_files(
    landing: LandingBucket,
    deliveries: Sequence[Delivery],
    new_files: Sequence[Sequence[StoredFile]],
    output_dir: str,
) -> DataFrame | None:
    """Parse `new_files` into `output_dir`, recording invalid line counts or an unreadable file on each delivery."""
    lines = landing.read([file for files in new_files for file in files])
    if deliveries[0].folder:
        delivery_lookup = [
            (delivery.origin, str(delivery.folder.day), str(index))
            for index, delivery in enumerate(deliveries)
        ]
        lines = lines.join(
            F.broadcast(
                build_listing_df(
                    landing.spark, delivery_lookup, _DELIVERY_FOLDER_SCHEMA
                )
            ),
            FOLDER,
            "left",
        )
    else:
        lines = lines.withColumns(
            {"delivery": F.lit(0), ORIGIN: F.lit(deliveries[0].origin)}
        )

    try:
        classified_lines = _write_by_verdict(lines, output_dir)
    except Exception as error:
        delivery_by_key = {
            file.key: delivery
            for delivery, files in zip(deliveries, new_files)
            for file in files
        }
        if (key := landing.unreadable_key(error)) not in delivery_by_key:
            raise
        delivery_by_key[key].unreadable_file = key
        return None
    # Safe to collect: there are at most four rejection reasons per delivery.
    for index, reason, count in (
        classified_lines.filter(is_bad())
        .groupBy("delivery", "verdict")
        .count()
        .collect()
    ):
        deliveries[int(index)].bad_lines[reason] = count
    return classified_lines


def _write_by_verdict(lines: DataFrame, output_dir: str) -> DataFrame:
    """Parse and write non-blank landing lines, partitioned by `delivery`, `verdict` and the lake's partition columns.

    Files of valid lines must match the lake schema as written, so invalid lines reuse existing
    columns: the line number goes in the identifier column and the text in the payload column.
    """
    parsed = parse_lines(lines).filter(F.col("verdict") != BLANK)
    events = to_events(
        parsed.withColumn("occurred_at", F.when(is_good(), F.col("occurred_at")))
    )
    bad_line_columns = {IDENTIFIER: "line_no", "raw": "line_text"}
    rows = events.withColumns(
        {
            target: F.when(is_good(), F.col(target)).otherwise(F.col(source))
            for target, source in bad_line_columns.items()
        }
    )
    output_table = Table(
        lines.sparkSession, output_dir, _CLASSIFIED_LINE_SCHEMA, _VERDICT_LAYOUT
    )
    with session_settings(lines.sparkSession, READ_SETTINGS):
        write_folders(
            output_table.as_stored(rows),
            output_dir,
            _VERDICT_PARTITION_COLUMNS,
            shuffle_by=(DATE, HOUR),
        )
    return output_table.read()


def _valid_events_path(base_dir: str, delivery_index: int) -> str:
    return f"{base_dir}/delivery={delivery_index}/verdict={GOOD}"


def _with_file_stats(files: DataFrame, classified_lines: DataFrame) -> DataFrame:
    """Add the `partitions` containing each file's events and the file's `bad_lines` count."""
    partitions = F.collect_set(F.when(is_good(), F.struct(DATE, HOUR))).alias(
        "partitions"
    )
    # Pre-aggregate the lines, because collect_set makes Spark sort its input.
    counts = classified_lines.groupBy(*_FILE_KEY_COLUMNS, "verdict", DATE, HOUR).count()
    file_stats = counts.groupBy(*_FILE_KEY_COLUMNS).agg(
        partitions, F.sum(F.when(is_bad(), F.col("count"))).alias("bad_lines")
    )
    return files.join(file_stats, _FILE_KEY_COLUMNS, "left").fillna(0, ["bad_lines"])


def _remove_ingested_files(
    deployment: Deployment, change: Change, files: DataFrame
) -> None:
    """Delete the lake events and manifest entries that belong to `files`."""
    lake = deployment.lake
    manifest = deployment.ingested_files
    file_keys = files.select(*_FILE_KEY_COLUMNS)
    entries = join_dimension(
        manifest.read_touched(files), file_keys, _FILE_KEY_COLUMNS, "left_semi"
    )
    for table, partitions in (
        (lake, entries.select(ORIGIN, F.inline("partitions"))),
        (manifest, files),
    ):
        change.rewrite_folders(
            table,
            join_dimension(
                table.read_touched(partitions),
                file_keys,
                _FILE_KEY_COLUMNS,
                "left_anti",
            ),
            partitions,
        )
