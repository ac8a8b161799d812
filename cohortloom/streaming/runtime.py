"""Shared streaming utilities: file sources, query startup and deduplication."""

import contextlib
import math
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortloom.session import shuffle_partitions
from cohortloom.storage.folders import Location, scratch_scope
from cohortloom.storage.tables import StoredTable

FILES_PER_BATCH = 8
_SINGLE_FILE_BATCHES = 3
# Session config key for the number of state store partitions in a new stream.
STATE_PARTITIONS = "spark.cohortloom.statePartitions"
# These jobs accept arbitrarily late data, so their state never expires and must be able to exceed memory.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# For queries using ``deduplicate_stream``. Nearly every row is its own group, so the first-level aggregate hash map
# fills immediately, and each row would be hashed and looked up twice in each of the four aggregation steps.
HIGH_CARDINALITY_SETTINGS = {
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false"
}


def stream_table(
    spark: SparkSession,
    path: str,
    schema: str,
    staging_path: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet table as a stream, with at most ``files_per_batch`` files per micro-batch.

    A folder is streamed in place. It may start empty, and files added later are picked up. A single-file table is
    split once into smaller files at ``staging_path``, because a micro-batch consists of whole files.
    """
    if Location(spark, path).is_file():
        table = spark.read.schema(schema).parquet(path)
        staged = StoredTable(spark, staging_path)
        if not staged.exists():
            staged.replace(
                table,
                maxRecordsPerFile=math.ceil(
                    table.count() / (_SINGLE_FILE_BATCHES * files_per_batch)
                ),
            )
        (path,) = staged.folders()
    # By default, Spark ignores a file that is moved in with a modification time more than a week old.
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.parquet(path)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update output mode.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task, whereas an aggregation combines them map-side.
    A row is new if all its occurrences have the same batch timestamp.
    """
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


def _state_partitions(spark: SparkSession) -> int:
    """Return the state partition count. Defaults to one per core, as even a tiny batch opens and commits them all."""
    cores = max(spark.sparkContext.defaultParallelism, FILES_PER_BATCH)
    return int(
        spark.conf.get(STATE_PARTITIONS, str(min(cores, shuffle_partitions(spark))))
    )


@contextlib.contextmanager
def _stream_settings(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily set the state partition count and any unset ``defaults``. A query retains its startup settings."""
    settings = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    settings["spark.sql.shuffle.partitions"] = str(_state_partitions(spark))
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def start(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    final_table: StoredTable,
    folder: str,
    interval: str | None = None,
    settings: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that passes new or updated rows to ``on_batch``, which must commit to ``final_table`` last.

    Without a trigger ``interval``, such as "1 minute", blocks until the query processes all available data and stops.
    ``settings`` apply only to this query and do not override values set on the session.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if final_table.has_batch(batch_id):
            # Spark replays a batch that finished just before a shutdown. Consume the rows so that state still advances.
            batch_df.write.format("noop").mode("append").save()
        else:
            with scratch_scope():
                on_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch_once)
        .trigger(**trigger)
    )
    with _stream_settings(
        stream.sparkSession, _ROCKSDB_STATE_SETTINGS | (settings or {})
    ):
        query = writer.option("checkpointLocation", f"{folder}/checkpoint").start()
    if not interval:
        query.awaitTermination()
        if not final_table.exists():
            # No input files yet. Create the tables with an empty batch whose id precedes the stream's batch ids.
            process_batch_once(
                stream.sparkSession.createDataFrame([], stream.schema), -1
            )
    return query
