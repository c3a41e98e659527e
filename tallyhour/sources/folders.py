"""Folder operations that use the Hadoop FileSystem API to support any path Spark can write to."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from functools import cached_property, lru_cache
from itertools import batched
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

# Options for all Parquet writes. Parquet pages already have checksums, so Hadoop's `.crc` sidecar
# files are disabled on locally mounted file systems. Other file systems aren't affected.
FILE_FORMAT_OPTIONS = {
    "compression": "snappy",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

# Remote file system calls are I/O-bound. Threads are reused because each needs its own JVM connection.
_FS_THREAD_POOL = ThreadPoolExecutor(16, thread_name_prefix="file-system")

_PART_FILE = re.compile(r"part-[^=]*\.parquet")

_PATHS_PER_CALL = 10_000


def parallel_map[Item, Result](
    func: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Apply `func` to each item on the file system thread pool and return results in order. Do not nest calls."""
    futures = [_FS_THREAD_POOL.submit(func, item) for item in items]
    wait(futures)
    return [future.result() for future in futures]


def escape_glob(path: str) -> str:
    """Escape glob characters such as `*` so that Spark's readers treat `path` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def load_paths(
    spark: SparkSession, reader: DataFrameReader, paths: Iterable[str]
) -> DataFrame:
    """Load literal paths like `reader.load`, batching them to avoid one JVM call per path."""
    jvm = spark._jvm
    java_paths = _get_java_member(jvm, "java.util.ArrayList")()
    separator = _get_java_member(jvm, "java.util.regex.Pattern", "compile")("\0")
    for batch in batched(paths, _PATHS_PER_CALL):
        java_paths.addAll(
            _to_java_collection(jvm, separator.split(escape_glob("\0".join(batch))))
        )
    return DataFrame(reader._jreader.load(jvm.PythonUtils.toSeq(java_paths)), spark)


def relative_file_path(root: Location) -> Column:
    """Return each scanned row's source file path relative to `root`."""
    encoded = F.substr("_metadata.file_path", F.lit(len(root.uri().rstrip("/")) + 2))
    return F.when(
        encoded.contains("%"),
        F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B"))),
    ).otherwise(encoded)


class Location:
    """A path to a file or folder that may not exist."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> Location:
        child = Location(self.spark, f"{self.path}/{name}")
        child._system = self._system
        return child

    @cached_property
    def _handle(self):
        return _get_java_member(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._handle.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.spark, self.path.rpartition("/")[0])

    def uri(self) -> str:
        """Return the absolute, percent-encoded URI, matching how Spark reports file paths."""
        return (
            Location(self.spark, self._system.makeQualified(self._handle).toString())
            ._handle.toUri()
            .toString()
        )

    def mounted_path(self) -> str | None:
        """Return a local path that Python can open, or None if the file system is not locally mounted."""
        uri = urlsplit(self.uri())
        return unquote(uri.path) if uri.scheme == "file" else None

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._handle)

    def children(self) -> list[Location]:
        """List child paths, excluding those Spark treats as hidden. Return an empty list if the folder is missing."""
        names, _ = self._listing()
        return [
            self / name for name in sorted(names) if not name.startswith(("_", "."))
        ]

    def entries(self) -> list[tuple[str, int | None, int | None]]:
        """List all entries, including hidden ones, as (name, size, mtime). Size and mtime are None for folders."""
        names, statuses = self._listing()
        if not names:
            return []
        listing = zip(
            names,
            *_get_status_attributes(
                self.spark._jvm, statuses, "isFile", "getLen", "getModificationTime"
            ),
        )
        return [
            (name, size, mtime) if is_file else (name, None, None)
            for name, is_file, size, mtime in listing
        ]

    def size_and_time(self) -> tuple[int, int]:
        """Return the file's size in bytes and modification time in epoch milliseconds."""
        if not self._system.isFile(self._handle):
            raise FileNotFoundError(self.path)
        status = self._system.getFileStatus(self._handle)
        return status.getLen(), status.getModificationTime()

    def set_time(self, modified_millis: int) -> None:
        self._system.setTimes(self._handle, modified_millis, -1)

    def make_folder(self) -> None:
        if not self._system.mkdirs(self._handle):
            raise OSError(f"cannot create {self.path}")

    def rename(self, target: Location) -> None:
        if not self._system.rename(self._handle, target._handle):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def merge_into(self, target: Location, shared_levels: int = 0) -> None:
        """Move this folder's contents into `target` without overwriting. The operation is resumable.

        A subfolder missing from `target` is moved with a single rename, except in the top `shared_levels`,
        where another job may be creating it concurrently. Parquet part files are renamed on a name
        collision, which can happen when the same task wrote to both folders.
        """

        def plan_moves(
            pair: Sequence[Location],
        ) -> list[tuple[Location, Location, bool]]:
            source, destination = pair
            destination.make_folder()
            existing_names = {child.name for child in destination.children()}
            renames = {
                name: f"part-{uuid.uuid4()}.parquet"
                for name in existing_names
                if _PART_FILE.fullmatch(name)
            }
            child_targets = [
                (child, renames.get(child.name, child.name))
                for child in source.children()
            ]
            return [
                (child, destination / name, name in existing_names)
                for child, name in child_targets
            ]

        pairs, level = [(self, target)], 0
        while pairs:
            candidates = [
                entry
                for entries in parallel_map(plan_moves, pairs)
                for entry in entries
            ]
            moves = [
                pair
                for *pair, target_exists in candidates
                if not target_exists and level >= shared_levels
            ]
            parallel_map(lambda pair: pair[0].rename(pair[1]), moves)
            pairs, level = [
                pair
                for *pair, target_exists in candidates
                if target_exists or level < shared_levels
            ], level + 1

    def read_bytes(self, offset: int, length: int) -> bytes:
        """Read up to `length` bytes from the file, starting at `offset`."""
        stream = self._system.open(self._handle)
        try:
            if offset:
                stream.seek(offset)
            return bytes(stream.readNBytes(length))
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes(0, self.size_and_time()[0]).decode()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. If two jobs create it concurrently, only one write is kept."""
        temp_file = self.parent / f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(temp_file._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if (
            not self._system.rename(temp_file._handle, self._handle)
            and not self.exists()
        ):
            raise OSError(f"cannot create {self.path}")

    def _listing(self) -> tuple[list[str], Iterable]:
        """Return this folder's entry names and statuses. Names are fetched as one string because JVM calls are slow."""
        if not self.is_folder():
            return [], []
        as_sequence = _get_java_member(
            self.spark._jvm, "scala.Predef", "genericWrapArray"
        )
        statuses = self._system.listStatus(self._handle)
        paths = as_sequence(
            _get_java_member(
                self.spark._jvm, "org.apache.hadoop.fs.FileUtil", "stat2Paths"
            )(statuses)
        )
        return [
            path.rpartition("/")[2] for path in paths.mkString("\0").split("\0") if path
        ], statuses


class WorkFolder(Location):
    """A working folder created at an unused path. This is the only `Location` type that supports deletion."""

    def __init__(self, parent: Location, name: str) -> None:
        super().__init__(parent.spark, f"{parent.path}/{name}")
        if self.exists():
            raise FileExistsError(self.path)
        self.make_folder()

    def remove(self) -> None:
        self._system.delete(self._handle, True)


def _to_java_collection(jvm, array):
    wrapped = _get_java_member(jvm, "scala.Predef", "genericWrapArray")(array)
    return _get_java_member(
        jvm, "scala.jdk.javaapi.CollectionConverters", "asJavaCollection"
    )(wrapped)


def _get_status_attributes(jvm, statuses, *getters: str) -> list[list]:
    """Apply each numeric or boolean getter to a `FileStatus` array, fetching its results as a single string."""
    java_statuses = _to_java_collection(jvm, statuses)
    collect = _get_java_member(
        jvm, "org.apache.commons.collections4.CollectionUtils", "collect"
    )
    return [
        json.loads(collect(java_statuses, _status_getter(jvm, getter)).toString())
        for getter in getters
    ]


@lru_cache
def _status_getter(jvm, name: str):
    """Return the equivalent of the Java method reference `FileStatus::name`."""
    method = _get_java_member(
        jvm, "org.apache.hadoop.fs.FileStatus"
    )._java_lang_class.getMethod(name, None)
    handle = (
        _get_java_member(jvm, "java.lang.invoke.MethodHandles")
        .publicLookup()
        .unreflect(method)
    )
    transformer_class = _get_java_member(
        jvm, "org.apache.commons.collections4.Transformer"
    )._java_lang_class
    return _get_java_member(
        jvm, "java.lang.invoke.MethodHandleProxies"
    ).asInterfaceInstance(transformer_class, handle)


@lru_cache
def _get_java_member(jvm, class_name: str, method: str | None = None):
    java_class = getattr(jvm, class_name)
    return getattr(java_class, method) if method else java_class
