"""Incrementally updated Parquet tables, and versioned outputs that are replaced on rerun."""

import contextlib
import json
import math
import time
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortloom.operators.filtering import prefilter_by_keys
from cohortloom.operators.salting import balanced_join, is_broadcastable
from cohortloom.storage.folders import Location, materialize, new_folder

_SHARD, _CLUSTER = "shard", "_cluster"
# How long a superseded folder is retained for in-flight readers.
READER_GRACE_SECONDS = 3600
# Minimum number of folders worth compacting.
COMPACTION_FOLDERS = 8
# At this size, scanning a folder costs far more than opening it, so further compaction gains little.
FULL_FOLDER_BYTES = 16 << 20
_RETAINED_COMMITS = 4
# Skip the cluster filter above this many clusters, since the lookup would read most Parquet pages anyway.
_MAX_LISTED_CLUSTERS = 5_000


class CommitLog:
    """A log of small commit files that list the active folders under a path. The latest commit is authoritative.

    Concurrent writers are not supported. A writer deletes its own superseded commits and folders, but never those
    from an earlier run.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._own_commits: list[str] = []
        self._own_folders: set[str] = set()
        self._superseded_at: dict[str, float] = {}

    def location(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def latest(self) -> dict:
        """Return the latest commit (version 0 if none): ``folders``, oldest first, and applied ``batches`` ranges."""
        name = self.location("_commits/[0-9]*.json").last_match()
        if name is None:
            return {"version": 0, "folders": [], "batches": []}
        return json.loads(self.location(f"_commits/{name}").read_text())

    def commit(self, previous: dict, **changes: object) -> None:
        """Commit ``changes`` on top of ``previous``. Any added folders must have been created by this writer."""
        commit = previous | changes | {"version": previous["version"] + 1}
        name = f"_commits/{commit['version']:010d}.json"
        self.location(name).create_text(json.dumps(commit))
        self._own_commits.append(name)
        if len(self._own_commits) > _RETAINED_COMMITS:
            self.location(self._own_commits.pop(0)).remove()
        old_folders, new_folders = (
            {folder["name"] for folder in entry["folders"]}
            for entry in (previous, commit)
        )
        self._own_folders |= new_folders - old_folders
        self._retire(self._own_folders - new_folders)

    def _retire(self, superseded: set[str]) -> None:
        """Schedule this writer's superseded folders for deletion after the grace period or on application exit."""
        now = time.monotonic()
        self._own_folders -= superseded
        for folder in superseded:
            self._superseded_at[folder] = now
            self.location(folder).remove_at_exit()
        self.purge(now - READER_GRACE_SECONDS)

    def purge(self, cutoff: float = math.inf) -> None:
        """Delete this writer's folders superseded before ``cutoff`` (monotonic clock), or at any time by default."""
        for folder, superseded_at in list(self._superseded_at.items()):
            if superseded_at < cutoff:
                self.location(folder).remove()
                del self._superseded_at[folder]


@contextlib.contextmanager
def new_version(spark: SparkSession, path: str | None) -> Iterator[str]:
    """Yield a unique folder under ``path`` and commit it as the ``current_version`` if the block succeeds.

    If no path is given, the output goes to the shared folder.
    """
    log = CommitLog(spark, path or new_folder(spark, "output"))
    name = f"data-{uuid.uuid4().hex}"
    yield f"{log.path}/{name}"
    log.commit(log.latest(), folders=[{"name": name}])


def current_version(spark: SparkSession, path: str) -> str:
    """Return the folder containing the latest committed output at ``path``."""
    for folder in CommitLog(spark, path).latest()["folders"]:
        return f"{path}/{folder['name']}"
    raise FileNotFoundError(f"Nothing has been stored at {path}")


class StoredTable:
    """A table of Parquet folders tracked by a ``CommitLog``.

    Each write creates its data folders before committing, so a job that fails midway leaves the previous version
    readable. A write with a ``batch`` id is applied at most once.

    A batch writes only its own rows. ``combine`` merges related rows on read and during compaction, and must give the
    same result whether applied once or incrementally. ``shard`` is a low-cardinality integer partition key by which
    rows can be read and replaced. ``cluster`` is an integer sort key that enables data skipping in ``lookup``.
    Spark sorts each task's rows to partition them by shard. If ``all_shards`` lists the values, each shard is written
    in a separate pass instead, which avoids buffering rows in memory.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        shard: Column | None = None,
        cluster: Column | None = None,
        all_shards: Collection[int] = (),
    ):
        self.spark = spark
        self.path = path
        self._log = CommitLog(spark, path)
        self._combine = combine or (lambda rows: rows)
        self._full_bytes = (
            FULL_FOLDER_BYTES if combine is None and cluster is None else math.inf
        )
        self._shard = shard
        self._cluster = cluster
        self._all_shards = all_shards

    def exists(self) -> bool:
        return self._log.latest()["version"] > 0

    def has_batch(self, batch: int | None) -> bool:
        """Return whether this batch id has already been committed."""
        return batch is not None and any(
            first <= batch <= last for first, last in self._log.latest()["batches"]
        )

    def folders(self) -> list[str]:
        """Return the paths of the table's active Parquet folders."""
        return [
            f"{self.path}/{folder['name']}" for folder in self._log.latest()["folders"]
        ]

    def read(self, shards: Collection[int] | None = None) -> DataFrame:
        """Read the table as of its latest commit, optionally limited to ``shards``."""
        return self._current(self._scan(self._log.latest(), shards).drop(_CLUSTER))

    def lookup(self, stored_keys: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows matching the keys, skipping other clusters' pages. The key must determine ``cluster``."""
        rows = (
            self._in_clusters_of(stored_keys)
            if is_broadcastable(stored_keys)
            else self.candidates(stored_keys, key)
        )
        return self._current(
            balanced_join(rows, stored_keys.select(*key).distinct(), key, "semi")
        )

    def candidates(self, stored_keys: DataFrame, key: Sequence[str]) -> DataFrame:
        """Prefilter the raw, uncombined rows by key without a shuffle. The result may include false positives."""
        rows = self._in_clusters_of(stored_keys)
        typed_keys = stored_keys.select(
            *[F.col(name).cast(rows.schema[name].dataType) for name in key]
        )
        return prefilter_by_keys(rows, typed_keys, key)

    def _in_clusters_of(self, stored_keys: DataFrame) -> DataFrame:
        rows = self._scan(self._log.latest())
        clusters = (
            stored_keys.select(self._cluster).distinct().take(_MAX_LISTED_CLUSTERS + 1)
        )
        if 0 < len(clusters) <= _MAX_LISTED_CLUSTERS:
            rows = rows.where(
                f"{_CLUSTER} IN ({', '.join(str(cluster) for (cluster,) in clusters)})"
            )
        return rows.drop(_CLUSTER)

    def shards_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct shard values of ``rows``."""
        return [shard for (shard,) in rows.select(self._shard).distinct().collect()]

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        """Append rows, first compacting the newest folders if needed.

        A folder is compacted only with newer folders whose total size is at least its own, so both the folder count
        and write amplification grow logarithmically with table size. Without ``combine`` or ``cluster``, compaction
        only copies rows, so it skips full folders and the cost per row is independent of table size.
        """
        if self.has_batch(batch):
            return
        previous = self._log.latest()
        folders = previous["folders"]
        compactable = [
            folder for folder in folders if folder["size"] < self._full_bytes
        ]
        for start in range(len(compactable) - COMPACTION_FOLDERS + 1):
            to_compact = compactable[start:]
            if 2 * to_compact[0]["size"] <= sum(
                folder["size"] for folder in to_compact
            ):
                compaction_rows = self._scan(previous | {"folders": to_compact}).drop(
                    _CLUSTER
                )
                retained = [folder for folder in folders if folder not in to_compact]
                folders = retained + self._write(
                    self._combine(compaction_rows).to(compaction_rows.schema)
                )
                break
        self._commit(previous, folders + self._write(rows), rows.schema, batch)

    def replace(
        self,
        rows: DataFrame,
        batch: int | None = None,
        shards: Collection[int] | None = None,
        **options: int,
    ) -> None:
        """Overwrite the whole table or the given ``shards``. ``options`` are passed to the DataFrameWriter."""
        if not self.has_batch(batch):
            previous = self._log.latest()
            retained = [
                entry
                for entry in previous["folders"]
                if shards is not None and entry["shard"] not in shards
            ]
            self._commit(
                previous, retained + self._write(rows, **options), rows.schema, batch
            )

    def merge(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame | None, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the affected shards with ``merge_fn(existing, rows)``. ``existing`` is ``None`` for a new table."""
        if not self.exists():
            self.replace(merge_fn(None, rows))
            return
        rows = materialize(rows)
        shards = self.shards_of(rows)
        self.replace(merge_fn(self.read(shards), rows), shards=shards)

    def purge(self) -> list[str]:
        """Delete this writer's old versions without waiting for readers and return the remaining unreferenced paths."""
        self._log.purge()
        active = set(self.folders())
        written = {
            f"{self.path}/{name}"
            for name in self._log.location("").names()
            if name.startswith("data-")
        }
        children = {
            f"{folder}/{name}"
            for folder in written - active
            for name in Location(self.spark, folder).names()
        }
        return sorted(
            path for path in children - active if not path.endswith("/_SUCCESS")
        )

    def _current(self, stored: DataFrame) -> DataFrame:
        return self._combine(stored)

    def _scan(self, commit: dict, shards: Collection[int] | None = None) -> DataFrame:
        if not commit["version"]:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        names = [
            folder["name"]
            for folder in commit["folders"]
            if shards is None or folder["shard"] in shards
        ]
        schema = StructType.fromJson(commit["schema"]).add(_CLUSTER, "long")
        return self.spark.read.schema(schema).parquet(
            *[f"{self.path}/{name}" for name in names]
        )

    def _commit(
        self, previous: dict, folders: list[dict], schema: StructType, batch: int | None
    ) -> None:
        batches = previous["batches"]
        if batch is not None:
            is_consecutive = batches and batches[-1][1] == batch - 1
            batches = (
                [*batches[:-1], [batches[-1][0], batch]]
                if is_consecutive
                else [*batches, [batch, batch]]
            )
        self._log.commit(
            previous, folders=folders, schema=schema.jsonValue(), batches=batches
        )

    def _write(self, rows: DataFrame, **options: int) -> list[dict]:
        folder = f"data-{uuid.uuid4().hex}"
        if self._cluster is not None:
            rows = rows.withColumn(
                _CLUSTER, self._cluster.cast("long")
            ).sortWithinPartitions(_CLUSTER)
        if self._shard is None:
            rows.write.options(**options).parquet(f"{self.path}/{folder}")
            shards = {folder: 0}
        elif self._all_shards:
            shards = {f"{folder}/{_SHARD}={shard}": shard for shard in self._all_shards}
            for name, shard in shards.items():
                rows.where(self._shard == shard).write.options(**options).parquet(
                    f"{self.path}/{name}"
                )
        else:
            writer = rows.withColumn(_SHARD, self._shard).write.options(**options)
            writer.partitionBy(_SHARD).parquet(f"{self.path}/{folder}")
            names = [
                name
                for name in self._log.location(folder).names()
                if name.startswith(f"{_SHARD}=")
            ]
            shards = {f"{folder}/{name}": int(name.partition("=")[2]) for name in names}
        return [
            {
                "name": name,
                "shard": shards[name],
                "size": self._log.location(name).size(),
            }
            for name in shards
        ]


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per ``key``. Batches append changed rows; reads return the latest version."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        cluster: Column | None = None,
    ):
        super().__init__(spark, path, self._latest_versions, cluster=cluster)
        self._key = key

    def upsert(
        self,
        rows: DataFrame,
        batch: int | None = None,
        is_deleted: Column | None = None,
    ) -> None:
        """Insert or update rows by key. Where ``is_deleted`` is true, delete the existing row instead."""
        deleted = F.lit(False) if is_deleted is None else is_deleted
        self.append(
            rows.withColumns(
                {"_version": F.lit(self._log.latest()["version"]), "_deleted": deleted}
            ),
            batch,
        )

    def _latest_versions(self, rows: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self._key).orderBy(F.desc("_version"))
        )
        return (
            rows.withColumn("_age", version_rank).where(F.col("_age") == 1).drop("_age")
        )

    def _current(self, stored: DataFrame) -> DataFrame:
        return (
            self._latest_versions(stored)
            .where(~F.col("_deleted"))
            .drop("_version", "_deleted")
        )
