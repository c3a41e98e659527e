"""Reports on the landing bucket's contents and their expected ingest outcomes.

Lines are aggregated per file before joining the file listing, so large files do not cause join skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhour.execution import (
    materialize,
    session_settings,
    repartition_if_small,
    with_columns_evaluated_once,
)
from tallyhour.functions.json_shapes import (
    VARIANT_SETTINGS,
    get_json_type,
    parse_object_fields,
)
from tallyhour.functions.text import ascii_lower
from tallyhour.functions.times import format_date, hour_to_day, format_hour
from tallyhour.operators.joins import join_dimension
from tallyhour.operators.lines import BLANK, bad_lines, is_bad, is_good, parse_lines
from tallyhour.operators.rollup import with_hour
from tallyhour.partitions import FIRST_HOUR, RUN_DELAY_MINUTES, HourRange
from tallyhour.schemas import EVENT_SCHEMA, HOUR, ORIGIN, QUARANTINED_LINE_SCHEMA
from tallyhour.sources.landing import FOLDER, LandingExtract, with_folder_columns

LINES_PER_BLOCK = 100_000


def _parse_landing_lines(landing: LandingExtract) -> DataFrame:
    return parse_lines(repartition_if_small(landing.raw_lines))


def dry_run_ingest(landing: LandingExtract, hours: HourRange) -> DataFrame:
    """Return file, byte and line counts and the expected outcome per folder that has files or is due in `hours`."""
    line_conditions = {
        "good_lines": is_good(),
        "blank_lines": F.col("verdict") == BLANK,
        "bad_lines": is_bad(),
    }
    per_file = (
        _parse_landing_lines(landing)
        .groupBy("file_id")
        .agg(
            *[
                F.count_if(condition).alias(name)
                for name, condition in line_conditions.items()
            ]
        )
    )
    files = (
        landing.files()
        .join(per_file, "file_id", "left")
        .withColumnRenamed("size_bytes", "total_bytes")
    )
    days = F.explode(
        F.sequence(F.lit(hours.first.day_number), F.lit(hours.last.day_number))
    ).alias("day")
    due_folders = landing.origins.select(ORIGIN, days).select(
        ORIGIN, format_date(F.col("day")).alias("folder_day")
    )
    sum_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("total_bytes", *line_conditions)
    ]
    outcome = (
        F.when(F.col("total_target_files") == 0, "skipped")
        .when(F.col("bad_lines") > 0, "failed")
        .otherwise("ok")
    )
    return (
        files.unionByName(due_folders, allowMissingColumns=True)
        .groupBy(*FOLDER)
        .agg(F.count("file_id").alias("total_target_files"), *sum_exprs)
        .withColumn("outcome", outcome)
    )


def find_invalid_lines(landing: LandingExtract) -> DataFrame:
    """Return the invalid lines from all objects verbatim, with their location and rejection reason."""
    object_keys = landing.objects.select("file_id", "object_key")
    invalid_lines = materialize(bad_lines(_parse_landing_lines(landing)), "bad-lines")
    return join_dimension(invalid_lines, object_keys, ["file_id"], "left").select(
        *QUARANTINED_LINE_SCHEMA.names
    )


def detect_field_drift(landing: LandingExtract) -> DataFrame:
    """Report schema drift per folder: observed top-level fields and JSON types, and missing declared fields."""

    def build_field_struct(name: Column, json_type: Column) -> Column:
        return F.struct(name.alias("field_name"), json_type.alias("json_type"))

    present_fields = F.transform(
        "fields",
        lambda field: build_field_struct(field.key, get_json_type(field.value)),
    )
    missing_fields = F.transform(
        F.array_except(F.lit(EVENT_SCHEMA.names), "fields.key"),
        lambda key: build_field_struct(key, F.lit("missing")),
    )
    with session_settings(landing.raw_lines.sparkSession, VARIANT_SETTINGS):
        parsed_lines = with_columns_evaluated_once(
            repartition_if_small(landing.raw_lines),
            fields=parse_object_fields(F.col("line_text")),
        )
        fields = parsed_lines.select(
            "file_id", F.inline(F.concat(present_fields, missing_fields))
        )
        per_file = materialize(fields.groupBy(*fields.columns).count(), "fields")
    return (
        join_dimension(
            per_file, landing.files().select("file_id", *FOLDER), ["file_id"]
        )
        .groupBy(
            *FOLDER,
            "field_name",
            "json_type",
            F.col("field_name").isin(EVENT_SCHEMA.names).alias("is_declared"),
        )
        .agg(F.sum("count").alias("line_count"), F.count("*").alias("file_count"))
    )


def find_misfiled_events(landing: LandingExtract) -> DataFrame:
    """Count events in the wrong day's folder, per folder and hour. The run for their hour never reads them."""
    per_file = (
        with_hour(_parse_landing_lines(landing).filter(is_good()))
        .groupBy("file_id", "hour")
        .count()
    )
    day_offset = F.unix_date(F.col("folder_day").cast("date")) - hour_to_day(
        F.col("hour")
    )
    return (
        per_file.join(landing.files(), "file_id")
        .filter(day_offset != 0)
        .groupBy(
            *FOLDER,
            format_hour(F.col("hour")).alias(HOUR),
            day_offset.cast("int").alias("days_off"),
        )
        .agg(F.sum("count").alias("event_count"), F.count("*").alias("file_count"))
    )


def find_unlisted_objects(objects: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the objects that no scheduled run lists, with the first matching reason."""
    day = _folder_day_number()
    reason = (
        F.when(day.isNull(), "bad_layout")
        .when(F.col("configured").isNull(), "unknown_origin")
        .when(day < FIRST_HOUR.day_number, "before_grid")
        .when(_missed_last_run(), "too_late")
    )
    return (
        with_folder_columns(objects)
        .join(origins.withColumn("configured", F.lit(True)), ORIGIN, "left")
        .select("file_id", "object_key", "size_bytes", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def find_recoverable_objects(objects: DataFrame, origins: Sequence[str]) -> DataFrame:
    """Return each late or misplaced `object_key` with every `event_origin` in its path, matched case-insensitively."""
    is_scheduled = F.coalesce(
        F.col(ORIGIN).isin(*origins) & ~_missed_last_run(), F.lit(False)
    )

    def is_in_object_key(origin: Column) -> Column:
        return ascii_lower(F.col("object_key")).contains(
            F.concat(F.lit("/"), ascii_lower(origin), F.lit("/"))
        )

    matched_origins = F.filter(
        F.lit(list(origins)).cast("array<string>"), is_in_object_key
    )
    return (
        with_folder_columns(objects)
        .filter(~is_scheduled)
        .select("object_key", F.explode(matched_origins).alias(ORIGIN))
    )


def _folder_day_number() -> Column:
    return F.unix_date(F.col("folder_day").cast("date")).cast("long")


def _missed_last_run() -> Column:
    """Return whether an object arrived after the last scheduled run that reads its folder."""
    return F.col("last_modified") > F.timestamp_seconds(
        (_folder_day_number() + 1) * 86400 + RUN_DELAY_MINUTES * 60
    )


def find_duplicate_files(
    landing: LandingExtract, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Find landing files that are line-for-line duplicates of an earlier file from the same origin.

    A checksum (the sum of line hashes) rules out most files without shuffling their lines. Only
    files with matching checksums have their lines sorted to compute an order-sensitive digest.
    """
    files = landing.files().select("file_id", ORIGIN, "last_modified")
    checksum_exprs = F.count("*").alias("line_count"), F.sum(
        F.hash("line_text").cast("decimal(20,0)")
    ).alias("content")
    candidates = _match_to_originals(
        files.join(landing.raw_lines.groupBy("file_id").agg(*checksum_exprs), "file_id")
    )
    candidates = materialize(candidates.select(*files.columns), "suspect-files")

    candidate_lines = join_dimension(
        landing.raw_lines, candidates.select("file_id"), ["file_id"], "left_semi"
    )
    matches = _match_to_originals(
        candidates.join(
            compute_content_digests(candidate_lines, lines_per_block), "file_id"
        )
    )
    duplicates = matches.filter(F.col("file_id") != F.col("original_file_id"))
    return duplicates.select("file_id", "original_file_id", ORIGIN, "line_count")


def _match_to_originals(files: DataFrame) -> DataFrame:
    """Return files that match another on origin, `line_count` and `content`, with their group's earliest file ID."""
    files = materialize(files, "file-contents")
    dedup_keys = [ORIGIN, "line_count", "content"]
    original_file_id = F.min(F.struct("last_modified", "file_id"))["file_id"].alias(
        "original_file_id"
    )
    originals = (
        files.groupBy(*dedup_keys)
        .agg(original_file_id, F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return join_dimension(files, originals, dedup_keys)


def compute_content_digests(
    raw_lines: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Compute each file's `line_count` and an order-sensitive 240-bit digest of its lines as `content`.

    Each line is hashed together with its rank using SHA-256, and the hashes are combined by XOR. Line
    numbers may have gaps, so the rank is the row number within a block of line numbers plus the
    line count of all preceding blocks. No window partition holds more than one block of a file's lines.
    """
    block_keys = ["file_id", "block"]
    blocks = raw_lines.withColumn("block", F.expr(f"line_no div {lines_per_block}"))
    cumulative_count = F.sum("count").over(
        Window.partitionBy("file_id").orderBy("block")
    )
    offsets = (
        blocks.groupBy(*block_keys)
        .count()
        .select(*block_keys, (cumulative_count - F.col("count")).alias("lines_before"))
    )

    hashed = blocks.select(
        *block_keys, "line_no", F.unhex(F.sha2("line_text", 256)).alias("text_hash")
    )
    rank = F.col("lines_before") + F.row_number().over(
        Window.partitionBy(*block_keys).orderBy("line_no")
    )
    ranked = hashed.join(offsets, block_keys).withColumn("rank", rank)
    positional_hashes = with_columns_evaluated_once(
        ranked, hex=F.sha2(F.concat("text_hash", F.encode(F.hex("rank"), "utf-8")), 256)
    )
    digest_words = [
        F.bit_xor(F.conv(F.substring("hex", start, 15), 16, 10).cast("long"))
        for start in (1, 16, 31, 46)
    ]
    return positional_hashes.groupBy("file_id").agg(
        F.count("*").alias("line_count"), F.array(*digest_words).alias("content")
    )
