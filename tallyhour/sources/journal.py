"""Exactly-once changes to Parquet tables.

Retrying an append duplicates rows, and a crash while a partition is rewritten from its own data
loses them. A change therefore stages all its rows next to the table and then writes a manifest.
Only then are the tables modified, in idempotent steps. The next job that writes to the table
completes any change that has a manifest and ignores any that doesn't.

A journal supports one writer at a time, or concurrent writers that are each scoped to a different
origin. Auxiliary tables, such as a ledger, are changed through the journal of the table they describe.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhour.execution import session_settings
from tallyhour.sources.folders import Location, WorkFolder, escape_glob, parallel_map
from tallyhour.sources.tables import (
    WRITE_SETTINGS,
    Table,
    empty_folders,
    write_folders,
    write_unshuffled,
)

# The manifest's file name indicates whether its change is append-only, replaces files, or is complete.
_ADDS = "adds.json"
_REWRITES = "rewrites.json"
_DONE = "done.json"

# The origins a job is scoped to, or None for a job on the whole table.
Origins = Collection[str] | None


class Change:
    """An ordered, all-or-nothing set of writes to one or more tables."""

    def __init__(self, folder: Location, origins: Origins) -> None:
        self._folder = folder
        self._has_company = bool(_scope_suffix(origins))
        self.steps: list[dict] = []
        self.tables: list[Table] = []

    def save(self, rows: DataFrame) -> Table:
        """Write `rows` to a staging table that exists until this change has been applied."""
        staged = Table(rows.sparkSession, self.new_folder(), rows.schema)
        write_folders(rows, staged.path, [])
        return staged

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` for reuse within this change."""
        return self.save(rows).read()

    def new_folder(self) -> str:
        """Return a unique staging path that is valid until this change has been applied."""
        return (self._folder / uuid.uuid4().hex).path

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append `rows` as new files, which are written once and later moved into the table."""
        self.move_in(table, self._write_like(table, rows).path)

    def append_unshuffled(self, table: Table, rows: DataFrame) -> None:
        """Append without a shuffle. `rows` must already be partitioned by the table's partition columns."""
        source = self.new_folder()
        with session_settings(rows.sparkSession, WRITE_SETTINGS):
            write_unshuffled(table.as_stored(rows), source, table.layout.folders)
        self.move_in(table, source)

    def move_in(self, table: Table, source: str) -> None:
        """Append the files under `source`, which must be in a `new_folder` and partitioned like `table`."""
        # Partition levels above the origin level are shared with jobs for other origins.
        shared_levels = (
            max(len(table.layout.folders) - 1, 0) if self._has_company else 0
        )
        self._add_step("append", table, source=source, shared_levels=shared_levels)

    def additions_to(self, path: str) -> str:
        """Return a staging folder whose files will be moved to `path`, preserving their partition folders."""
        source = self.new_folder()
        self.steps.append(
            {"action": "append", "source": source, "path": path, "shared_levels": 0}
        )
        return source

    def swap_folders(self, table: Table, rows: DataFrame) -> Table:
        """Replace the partitions present in `rows`, writing the rows once, and return the staged table.

        The old partitions are backed up under `{table}.journal/replaced` rather than deleted.
        """
        staged = self._write_like(table, rows)
        if not table.is_empty():
            backup_dir = get_journal_location(table) / "replaced" / uuid.uuid4().hex
            self._add_step(
                "set_aside", table, names=staged.folder_names(), keep_in=backup_dir.path
            )
        self.move_in(table, staged.path)
        return staged

    def rewrite_folders(
        self,
        table: Table,
        rows: DataFrame,
        affected_df: DataFrame,
        dealt_out: bool = False,
    ) -> None:
        """Overwrite the partitions present in `affected_df` with `rows`, which must all belong to those partitions.

        Partitions that receive no rows are truncated, and old files aren't backed up. This requires
        writing the rows twice, unless none of the partitions exists yet. In that case the shuffle is
        also skipped if `dealt_out` is set, meaning `rows` are already partitioned like the table.
        """
        names = table.folder_names(affected_df)
        if names:
            self._add_copy(table, rows, names=names)
        elif dealt_out:
            self.append_unshuffled(table, rows)
        else:
            self.append(table, rows)

    def overwrite(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the whole table. The existing data stays readable while `rows` are computed."""
        if table.is_empty():
            self.append(table, rows)
        else:
            self._add_copy(table, rows, names=None)

    def empty_folders(self, table: Table, names: Sequence[str]) -> None:
        """Truncate the partitions in `names`, as returned by `Table.folder_names`."""
        self._add_step("empty", table, names=list(names))

    def _write_like(self, table: Table, rows: DataFrame) -> Table:
        staged = replace(table, path=self.new_folder(), catalog_name=None)
        write_folders(table.as_stored(rows), staged.path, table.layout.folders)
        return staged

    def _add_copy(
        self, table: Table, rows: DataFrame, names: Sequence[str] | None
    ) -> None:
        staged = self.save(table.as_stored(rows))
        layout = {"schema": staged.schema.jsonValue(), "folders": table.layout.folders}
        self._add_step("copy", table, source=staged.path, names=names, **layout)

    def _add_step(self, action: str, table: Table, **details: object) -> None:
        if table not in self.tables:
            self.tables.append(table)
        self.steps.append({"action": action, "path": table.path, **details})


@contextmanager
def changing(
    table: Table, change_id: str | None = None, origins: Origins = None
) -> Iterator[Change]:
    """Stage writes and commit them when the block exits. If the block raises, none of them is applied."""
    recover(table, origins)
    staging_dir = WorkFolder(
        get_journal_location(table) / "pending",
        uuid.uuid4().hex + _scope_suffix(origins),
    )
    change = Change(staging_dir, origins)
    try:
        yield change
    except Exception:
        staging_dir.remove()
        raise
    manifest = staging_dir / (
        _ADDS if all(step["action"] == "append" for step in change.steps) else _REWRITES
    )
    manifest.create_text(json.dumps({"id": change_id, "steps": change.steps}))
    _publish(table, manifest)
    staging_dir.remove()
    for changed_table in change.tables:
        changed_table.create_if_absent().refresh()


def apply_once(
    table: Table, change_id: str, write_fn: Callable[[Change], object]
) -> bool:
    """Apply the change staged by `write_fn` unless `change_id` was already applied. Return whether it was new."""
    recover(table)
    if _get_applied_marker(table, change_id).exists():
        return False
    with changing(table, change_id) as change:
        write_fn(change)
    return True


def recover(table: Table, origins: Origins = None) -> Table:
    """Complete any change left pending by an interrupted job. Call this before writing to `table`."""
    for manifest in _find_pending_manifests(table, origins, _ADDS, _REWRITES):
        _publish(table, manifest)
        table.refresh()
    return table


def require_no_pending_rewrite(table: Table, origins: Origins = None) -> Table:
    """Raise if `table` has a pending rewrite, since whole partitions may be missing. Meant for read-only jobs.

    A pending append is allowed, as its rows just become visible slightly later.
    """
    if _find_pending_manifests(table, origins, _REWRITES):
        raise RuntimeError(
            f"{table.path} is being rewritten; wait for that job, or start it again if it was stopped"
        )
    return table


def get_journal_location(table: Table) -> Location:
    return Location(table.spark, f"{table.path}.journal")


def _scope_suffix(origins: Origins) -> str:
    """Return the suffix of a change's folder name. Only single-origin changes are skipped by other origins' jobs."""
    return (
        f"@{next(iter(origins)).encode().hex()}"
        if origins is not None and len(origins) == 1
        else ""
    )


def _find_pending_manifests(
    table: Table, origins: Origins, *names: str
) -> list[Location]:
    folders = (get_journal_location(table) / "pending").children()
    if origins is not None:
        suffixes = tuple(_scope_suffix([origin]) for origin in origins)
        folders = [
            folder
            for folder in folders
            if "@" not in folder.name or folder.name.endswith(suffixes)
        ]
    return [
        folder / name
        for folder in folders
        for name in names
        if (folder / name).exists()
    ]


def _publish(table: Table, manifest: Location) -> None:
    change = json.loads(manifest.read_text())
    for index, step in enumerate(change["steps"]):
        # Replaying a step that removes files would undo later steps, so record its completion.
        step_marker = manifest.parent / f"step-{index}"
        if not step_marker.exists():
            _apply_step(table.spark, step)
            if step["action"] != "append":
                step_marker.create_text("")
    if change["id"] is not None:
        _get_applied_marker(table, change["id"]).create_text("")
    manifest.rename(manifest.parent / _DONE)


def _apply_step(spark: SparkSession, step: dict) -> None:
    target = Location(spark, step["path"])
    match step["action"]:
        case "append":
            Location(spark, step["source"]).merge_into(target, step["shared_levels"])
        case "set_aside":
            _move_to_backup(target, step["names"], Location(spark, step["keep_in"]))
        case "copy":
            rows = spark.read.schema(StructType.fromJson(step["schema"])).parquet(
                escape_glob(step["source"])
            )
            write_folders(rows, target.path, step["folders"], replacing=step["names"])
        case "empty":
            empty_folders(target, step["names"])
        case unknown:
            raise ValueError(
                f"a manifest for {target.path} has the unknown action {unknown!r}"
            )


def _move_to_backup(table: Location, names: Sequence[str], keep_in: Location) -> None:
    def move_partition(name: str) -> None:
        if (folder := table / name).exists():
            folder.rename(keep_in / name.replace("/", ","))

    keep_in.make_folder()
    parallel_map(
        move_partition,
        [child.name for child in table.children()] if names == [""] else names,
    )


def _get_applied_marker(table: Table, change_id: str) -> Location:
    return (
        get_journal_location(table) / "applied" / f"change-{quote(change_id, safe='')}"
    )
