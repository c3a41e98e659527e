"""Spark execution helpers: caching, size estimation, scoped settings and shared scratch storage."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhour.sources.folders import FILE_FORMAT_OPTIONS, escape_glob

# Below this many bytes per core, a scan tends to have fewer splits than there are cores.
_BYTES_PER_CORE = 4 << 20

_CONCURRENT_JOBS = 8

# Maps (session, setting) to the original value, followed by the overrides of active `session_settings` blocks.
_ACTIVE_SETTINGS: dict[tuple[SparkSession, str], list[str | None]] = {}
_SETTINGS_LOCK = threading.Lock()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new folder name below `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder that lasts as
    long as the Python process.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _get_local_scratch_dir().name
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@cache
def _get_local_scratch_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tallyhour-", ignore_cleanup_errors=True)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write `rows` to a new scratch table and read it back. The result survives executor loss and has a known size."""
    path = new_scratch_path(rows.sparkSession, prefix)
    rows.write.options(**FILE_FORMAT_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within a `with` block. Lineage is preserved, so lost partitions are recomputed."""
    # Let AQE coalesce partitions; otherwise a small result keeps the session's full shuffle partition count.
    with session_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override SQL settings within a `with` block. Originals are restored when the last block on any thread exits."""
    with _SETTINGS_LOCK:
        for name, value in settings.items():
            _ACTIVE_SETTINGS.setdefault(
                (spark, name), [spark.conf.get(name, None)]
            ).append(value)
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            for name, value in settings.items():
                _restore_setting(spark, name, value)


def _restore_setting(spark: SparkSession, name: str, value: str) -> None:
    original, *overrides = _ACTIVE_SETTINGS.pop((spark, name))
    overrides.remove(value)
    if overrides:
        _ACTIVE_SETTINGS[spark, name] = [original, *overrides]
        spark.conf.set(name, overrides[-1])
    elif original is None:
        spark.conf.unset(name)
    else:
        spark.conf.set(name, original)


def run_concurrently(spark: SparkSession, jobs: Sequence[Callable[[], object]]) -> None:
    """Run independent Spark jobs concurrently so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(job)) for job in jobs
        ]:
            future.result()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows` without running a job. Filter selectivity is ignored."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_rebalance_settings(rows: DataFrame) -> dict[str, str]:
    """Return the setting that caps partition size at roughly the input size per core when rebalancing `rows`.

    Spark splits a skewed partition only above the advisory size, which suits large inputs and is left
    unchanged for them. On smaller inputs, one task would do most of the work while other cores sit idle.
    """
    spark = rows.sparkSession
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    advisory_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(spark.conf.get(conf_key))
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(scans.apply(index).stats().sizeInBytes()) for index in range(scans.size())
    )
    return {
        conf_key: str(
            min(
                advisory_bytes,
                max(
                    input_bytes // spark.sparkContext.defaultParallelism,
                    _BYTES_PER_CORE,
                ),
            )
        )
    }


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether `rows` is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are not shuffled."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores)
        if estimate_size_bytes(rows) < cores * _BYTES_PER_CORE
        else rows
    )


def with_columns_evaluated_once(rows: DataFrame, **exprs: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated only once per row.

    Spark inlines a projected expression into each filter that uses it, but never inlines a generator's output.
    """
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*[expr.alias(name) for name, expr in exprs.items()]))
        ),
    )


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of job parameters that needs no Python worker. Missing keys become null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
