"""Helpers for the cluster file system and for scratch tables in the shared folder."""

import contextlib
import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cohortloom.session import shuffle_partitions

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Limit a scratch table to one file per core or one file per this many input bytes, whichever allows more files.
_MIN_INPUT_BYTES_PER_FILE = 2 << 20
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_scratch: ContextVar[list["Location"] | None] = ContextVar(
    "scoped_scratch", default=None
)


class Location:
    """A path on any Hadoop file system available to the session. Use only for listings and small metadata files."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the total size of the file or folder in bytes."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """List the names of the folder's entries."""
        return [
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        ]

    def last_match(self) -> str | None:
        """Expand the path as a glob and return the name of the last match in sort order, if any."""
        matches = self._system.globStatus(self._path)
        return matches[-1].getPath().getName() if matches else None

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a new text file."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(f"Another writer has made {self.uri()}")

    def remove(self) -> None:
        """Delete the path recursively. Use only on paths created by this run."""
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the path for deletion on application exit. Use only on paths created by this run."""
        self._system.deleteOnExit(self._path)


@functools.cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="cohortloom-")


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    configured_path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_path:
        return configured_path.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return _local_folder()
    raise ValueError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it. Fails if the path already exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_table_by_brand(rows: DataFrame, path: str) -> DataFrame:
    """Like ``write_table``, but partitioned by brand. Does not shuffle, so a large brand stays spread across tasks."""
    rows.write.partitionBy("brand_id").parquet(path)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
    # An empty-string partition value is read back as null.
    return stored.fillna({"brand_id": ""}).select(rows.columns)


@contextlib.contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query in the block finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the DataFrame's source tables. Spark treats an unknown size as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).computeStats().sizeInBytes()))
        for index in range(leaves.size())
    )


def input_file_count(rows: DataFrame) -> int:
    """Count the DataFrame's input files without transferring their paths from the JVM."""
    return len(rows._jdf.inputFiles())


def _write_scratch(
    rows: DataFrame, scope: list[Location] | None, merge_tasks: bool = True
) -> DataFrame:
    path = new_folder(rows.sparkSession, "scratch")
    max_files = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        input_bytes(rows) // _MIN_INPUT_BYTES_PER_FILE,
    )
    if merge_tasks and max_files < shuffle_partitions(rows.sparkSession):
        rows = rows.coalesce(max_files)
    with freeing_shuffles(rows.sparkSession):
        stored = write_table(rows, path)
        location = Location(rows.sparkSession, path)
    if scope is None:
        location.remove_at_exit()
    else:
        scope.append(location)
    return stored


@contextlib.contextmanager
def scratch_scope() -> Iterator[Callable[..., DataFrame]]:
    """Delete the scratch tables created inside the block on exit.

    Yields a function like ``materialize`` for results that outlive the block; their tables belong to the parent scope.
    Pass it ``merge_tasks=False`` to skip coalescing when the final stage costs far more than its input size suggests.
    """
    scratch_locations: list[Location] = []
    parent_scope = _scoped_scratch.get()
    token = _scoped_scratch.set(scratch_locations)
    try:
        yield functools.partial(_write_scratch, scope=parent_scope)
    finally:
        _scoped_scratch.reset(token)
        for location in scratch_locations:
            location.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a scratch table, retained until its ``scratch_scope`` or the application exits.

    Unlike a cache, the table survives executor loss, truncates the lineage, and lets each reader prune columns.
    """
    return _write_scratch(rows, _scoped_scratch.get())
