"""A small edge-case extract with many nulls, duplicates, ties and boundary values.

All data is synthetic, and the malformed lines, keys and cells are intentional.
"""

import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhour.partitions import ORIGINS
from tallyhour.queries.extract import TABLES
from tallyhour.schemas import PARTITIONED_EVENT_SCHEMA, WAREHOUSE_ROLLUP_SCHEMA
from tests.support import make_event, make_json_line, make_rollup_row, parse_utc

EVENT_TYPES = [
    "click",
    "click",
    "Click",
    "click ",
    "",
    None,
    "a|b",
    "café",
    "café",
    "￿",
    "\U0001f600",
]

PAYLOADS = [
    *[
        None,
        "",
        "null",
        "12",
        '"text"',
        "[1]",
        "{}",
        " { } ",
        '{"ms":1}{"ms":2}',
        "{'ms':3}",
        '{"ms":4,}',
        '{"ms":',
    ],
    *[
        '{"ms":5}',
        '{"ms":"060"}',
        '{"ms":1.0}',
        '{"ms":-1}',
        '{"ms":1234567890}',
        '{"MS":6}',
        '{"ms":null}',
    ],
    *[
        '{"a":{"ms":7}}',
        '{"":1,"a.b":[true],"\\u006ds":8}',
        '{"ms":NaN}',
        '{"ms":9,"pad":"' + "x" * 400 + '"}',
    ],
]

EVENT_TIMES = [
    *[
        None,
        "1970-01-01",
        "2023-12-20 05:00",
        "2023-12-31 23:59:59.999999",
        "2024-01-01",
        "2024-01-05 10:00",
    ],
    *[
        "2024-01-05 10:30",
        "2024-01-05 11:00:00.000001",
        "2024-01-07 23:50",
        "2024-01-08 00:10",
        "2024-01-10 10:59:59",
    ],
    *[
        "2024-01-25 12:00",
        "2024-01-30 23:59:59",
        "2024-01-31 23:30",
        "2038-01-19 03:14:08",
    ],
]


def write_extract(output_dir, tables):
    for name, schema in TABLES.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        if name == "events":
            table = table.set_column(0, "ts", table["ts"].cast(pa.timestamp("us")))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def build_edge_case_tables():
    choice = random.Random(1).choice
    tables = {
        "activity_events": _generate_events(choice),
        "warehouse_rollups": _generate_rollups(choice),
    }
    tuple_tables = {
        "event_origins": [(origin,) for origin in ORIGINS],
        "run_steps": _generate_run_steps(choice),
        "events": _generate_user_feed(choice),
        **_build_landing_tables(),
        **_build_staging_tables(),
    }
    return tables | {
        name: [dict(zip(TABLES[name].names, row)) for row in rows]
        for name, rows in tuple_tables.items()
    }


def _generate_events(choice):
    events = []
    for _ in range(400):
        occurred_at = choice(EVENT_TIMES)
        delay = timedelta(
            seconds=choice([-90.5, 0, 1, 45 * 60, 75 * 60, 75 * 60 + 1, 12 * 86400])
        )
        fields = {
            "another_id": choice([None, None, 1, 2, 2**40]),
            "event_type": choice(EVENT_TYPES),
            "source": choice(["web", "Web", "", None]),
            "raw": choice(PAYLOADS),
            "event_origin": choice(
                ["prod-app", "prod-app", "something-else", "old/app=1%41", ""]
            ),
            "received_at": parse_utc(occurred_at or "2024-01-15") + delay,
        }
        events.append(
            make_event(
                occurred_at, choice([None, -1, 0, 1, 1, 1, 2, 3, 2**40]), **fields
            )
        )
    unique_id_events = [
        make_event(
            choice(EVENT_TIMES),
            entity_id,
            another_id=entity_id // 2,
            event_type=choice(EVENT_TYPES),
        )
        for entity_id in range(100, 160)
    ]
    redelivered = [
        {**event, "received_at": parse_utc("2024-01-22")} for event in events[:30]
    ]
    return events + unique_id_events + events[:40] + redelivered


def _generate_rollups(choice):
    hours = ["2024-01-05 10:00:00", "2024-01-05 12:00:00", "2023-12-20 05:00:00"]
    rows = []
    for _ in range(300):
        row = make_rollup_row(
            choice([*hours, "2024-01-05-10:00", "2024-02-30 01:00:00", "", None]),
            choice([1, 1, 2, 3, 0, -1, None, 10**19]),
            choice(
                [
                    "2024-01-05 11:15:00",
                    "2024-01-05 11:15:00.5",
                    "2024-01-06 00:00:00.123456",
                    None,
                ]
            ),
            another_id=choice(["1", "2", None, " 1", "9223372036854775808"]),
            event_origin=choice(["prod-app", "prod-app", "", None]),
        )
        overrides = [
            {},
            {},
            {"occurred_at_date_utc": "2024-01-05 00:00:00"},
            {"event_type": choice(EVENT_TYPES)},
        ]
        rows.append(
            row | choice([*overrides, {choice(WAREHOUSE_ROLLUP_SCHEMA.names): None}])
        )
    return rows + rows[:30]


def _generate_run_steps(choice):
    keys = [
        "2024-01-01-01:00",
        "2024-01-05-11:00",
        "2024-01-05-12:20",
        "2024-01-08-00:00",
        "2024-01-31-00:00",
    ]
    keys += [
        "2024-01-01-00:15",
        "2024-03-01-00:00",
        "2024-02-30-01:00",
        "2024-01-05-24:00",
        "2024-01-05-11:00\n",
        None,
    ]
    rows = []
    for run_id in range(80):
        key = choice(keys)
        origin = choice(["prod-app", "prod-app", "something-else", "", None])
        started_at = parse_utc(choice(["2024-01-05 11:15", "2024-01-08 23:59:59"]))
        for step in ("ingest", "rollup", "load")[: choice([1, 2, 3, 3, 3])]:
            status = choice(
                ["SUCCESS", "SUCCESS", "SUCCESS", "FAILURE", "CANCELED", "STARTED"]
            )
            started_at += timedelta(seconds=choice([0, 30]))
            rows.append(
                (
                    run_id,
                    step,
                    key,
                    origin,
                    status,
                    started_at,
                    None,
                    choice([0, 3, None]),
                    choice([2.0, 9.0, None]),
                )
            )
    return rows


def _generate_user_feed(choice):
    props = [
        '{"k":3}',
        '{"k":"-3"}',
        '{"k":4.0}',
        '{"k":2147483648}',
        '{"k":"08"}',
        '{"K":1}',
        "[1]",
        "{",
        None,
    ]
    props += ['{"k": 0}', '{"k": -5}', '{"k":07}', '{"k":1}x', '{"k":1,"j":2}']
    return [
        (
            parse_utc(choice(EVENT_TIMES)),
            choice([None, *range(-9, 9)]),
            choice(EVENT_TYPES),
            choice(props),
        )
        for _ in range(200)
    ]


def _build_landing_tables():
    month_end_ts = "2024-01-31T23:30:00Z"
    valid_lines = [
        make_json_line(month_end_ts),
        make_json_line(month_end_ts),
        " \t\r",
        make_json_line(
            "2024-02-01T05:15:00.5+05:45",
            who="12",
            another_id=2.5,
            event_type=12,
            raw=["\U0001f600"],
        ),
        make_json_line("2024-01-31", who=True, event_type="", extra=None, raw=None)
        + "\r",
        make_json_line("2024-01-05 10:00:00", who=None, event_type=None),
        make_json_line(None),
        "{}",
    ]
    lines_with_errors = [
        make_json_line(month_end_ts)[:-1],
        make_json_line(month_end_ts) * 2,
        "[1]",
        make_json_line(who=3e9),
        make_json_line(another_id=""),
        make_json_line(1704103500),
        make_json_line(month_end_ts),
    ]
    objects = [
        (
            "some-partition/prod-app/2024-01-31/a.json.gz",
            "2024-02-01 00:15",
            valid_lines,
        ),
        (
            "some-partition/prod-app/2024-01-31/again/a.json.gz",
            "2024-02-01 00:15",
            valid_lines,
        ),
        (
            "some-partition/prod-app/2024-01-30/reversed.json.gz",
            "2024-01-31 00:15:01",
            valid_lines[::-1],
        ),
        (
            "some-partition/prod-app/2023-12-31/old.json.gz",
            "2024-01-01",
            [make_json_line("2023-12-31T23:00:00Z")],
        ),
        (
            "some-partition/something-else/2024-01-31/a.json.gz",
            "2024-01-31",
            valid_lines,
        ),
        (
            "some-partition/something-else/2024-01-31/bad.json.gz",
            "2024-01-31",
            lines_with_errors,
        ),
        ("some-partition/a-third-place/2024-02-05/_SUCCESS", "2024-02-05", []),
        (
            "some-partition/Prod-App/2024-01-31/a.json.gz",
            "2024-01-31",
            lines_with_errors,
        ),
        ("some-partition/prod-app/2024-02-30/a.json.gz", "2024-01-31", valid_lines),
        ("some-partition/prod-app/2024-01-31", "2024-01-31", valid_lines),
        (
            "backup/some-partition/prod-app/2024-01-31/a.json.gz",
            "2024-01-31",
            valid_lines,
        ),
        ("backup/A-Third-Place/why-not-a-fourth/_a.retry", "2024-01-31", valid_lines),
        ("../a-third-place//é:", "2024-01-31", valid_lines),
    ]
    lines = [
        (file_id, position * (file_id * 60_000 + 1), text)
        for file_id, (_, _, file_lines) in enumerate(objects)
        for position, text in enumerate(file_lines, 1)
    ]
    listing = [
        (file_id, key, 100 + file_id, parse_utc(arrived_at))
        for file_id, (key, arrived_at, _) in enumerate(objects)
    ]
    return {
        "raw_files": listing,
        "raw_lines": [
            *lines,
            (99, 1, "not listed"),
            (99, 2, make_json_line(month_end_ts)),
        ],
    }


def _build_staging_tables():
    rollup_cols = WAREHOUSE_ROLLUP_SCHEMA.names
    event_cols = PARTITIONED_EVENT_SCHEMA.names

    def make_rollup_cells(event_count):
        return list(make_rollup_row(events=event_count).values())

    def make_event_cells(entity_id, occurred_at):
        return [
            entity_id,
            "true",
            "click",
            occurred_at,
            None,
            "{}",
            "2024-01-05",
            "not recomputed",
            "prod-app",
        ]

    files = [
        (
            "aggregates/rollups/plain.parquet",
            rollup_cols,
            [
                make_rollup_cells("3"),
                make_rollup_cells("3"),
                make_rollup_cells(None),
                make_rollup_cells("-007"),
            ],
        ),
        (
            "x/aggregates/rollups/reversed.parquet",
            [name.upper() for name in rollup_cols[::-1]],
            [make_rollup_cells("4")[::-1]],
        ),
        (
            "aggregates/rollups/twice.parquet",
            ["Event_Count", "event_count", None, " event_type"],
            [["5", "x", "", ""]],
        ),
        ("aggregates/rollups/loaded.parquet", rollup_cols, [make_rollup_cells("x")]),
        (
            "aggregates/rollups/bad_count.parquet",
            rollup_cols,
            [
                make_rollup_cells("1"),
                make_rollup_cells("1.0"),
                make_rollup_cells("9" * 39),
            ],
        ),
        (
            "aggregates/rollups/short_row.parquet",
            rollup_cols,
            [make_rollup_cells("x"), make_rollup_cells("1")[1:]],
        ),
        ("aggregates/rollups/null_row.parquet", rollup_cols, [None]),
        ("aggregates/rollups/unopened.parquet", None, []),
        ("aggregates/rollups/no_rows.parquet", [], []),
        ("aggregates/rollups/other.PARQUET", rollup_cols, [make_rollup_cells("1")]),
        (
            "events/raw/good.parquet",
            event_cols,
            [
                make_event_cells("2.5", "2024-01-05T23:30:00-05:00"),
                make_event_cells(None, None),
            ],
        ),
        (
            "events/raw/bad_time.parquet",
            event_cols,
            [make_event_cells("1", "2024-01-05"), make_event_cells("1", "1704103500")],
        ),
    ]
    base_time = parse_utc("2024-01-06")
    history = [
        ("rollup_daily_activity", files[3][0], "current", "LOADED"),
        ("rollup_daily_activity", files[3][0], "current", "LOADED"),
        ("rollup_daily_activity", files[3][0], "earlier", "LOADED"),
        ("rollup_daily_activity", files[0][0], "earlier", "LOADED"),
        ("rollup_daily_activity", files[0][0], "earliest", "LOADED"),
        ("rollup_daily_activity", files[1][0], "current", "LOAD_FAILED"),
        ("trial", files[2][0], "current", "LOADED"),
        ("trial", files[2][0], "current", "LOADED"),
    ]
    return {
        "staged_files": [
            (file_id, path, "current", base_time, header)
            for file_id, (path, header, _) in enumerate(files)
        ],
        "staged_rows": [
            (file_id, row_no, cells)
            for file_id, file in enumerate(files)
            for row_no, cells in enumerate(file[2], 1)
        ],
        "load_history": [
            (load_id, *load[:3], base_time + timedelta(hours=load_id), load[3])
            for load_id, load in enumerate(history)
        ],
    }
