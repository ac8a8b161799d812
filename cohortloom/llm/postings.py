"""Find the few shared hash keys among the hundreds generated per document.

Nearly all keys are unique, and one Spark row per key would be several times the size of the corpus. Postings are
therefore shuffled as arrays, one per key range, and only those with a shared key are expanded into rows.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortloom.llm.arrays import run_start_mask, split_batches
from cohortloom.session import shuffle_partitions

# Maps column names to equal-length integer arrays. The first column is ``key``, a well-mixed 64-bit hash.
Postings = dict[str, np.ndarray]

# Approximate number of postings a task buffers at once, on either side of the shuffle.
MAX_BUFFERED_POSTINGS = 600_000
# Above this many ranges the arrays are too short to be efficient, so postings are shuffled to coarser ranges first.
MAX_DIRECT_RANGES = 20_000


def find_colliding_postings(
    texts: DataFrame,
    build_postings: Callable[[pa.RecordBatch], Postings],
    schema: str,
    expected_postings: float,
) -> DataFrame:
    """Return the postings that share a key with a different posting. The result may contain duplicates.

    ``build_postings`` maps a batch with a ``text`` column to postings matching ``schema``, and ``expected_postings``
    estimates their total count. If a key already collides within a task, only one posting is sent to its own key range.
    The rest go to a range chosen by the task, which spreads hot keys across all ranges.
    """
    n_partitions = shuffle_partitions(texts.sparkSession)
    n_ranges = n_partitions * (
        int(expected_postings / MAX_BUFFERED_POSTINGS / n_partitions) + 1
    )
    fields = [
        f"{field.name} array<{field.dataType.simpleString()}>"
        for field in StructType.fromDDL(schema)
    ]
    packed_schema = ", ".join(["key_range int", *fields])
    n_initial_ranges = (
        n_ranges if n_ranges <= MAX_DIRECT_RANGES else math.isqrt(n_ranges)
    )

    def repack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            pa.table(batch[i : i + n_initial_ranges])
            for batch in batches
            for i in range(0, len(batch), n_initial_ranges)
        )
        return _emit_shuffle_batches(map(_unpack_postings, chunks), n_ranges)

    def filter_shared_keys(arrays: pa.Table) -> pa.Table:
        sorted_postings, _, is_shared = _sort_by_key(_unpack_postings(arrays))
        return pa.table(_select_postings(sorted_postings, is_shared))

    # Sort so that a retried task produces the same arrays regardless of input row order.
    packed = texts.sortWithinPartitions(*texts.columns).mapInArrow(
        lambda batches: _emit_shuffle_batches(
            map(build_postings, split_batches(batches)), n_initial_ranges
        ),
        packed_schema,
    )
    if n_initial_ranges < n_ranges:
        n_salts = -(-n_partitions // n_initial_ranges)
        row_hash = F.xxhash64(*packed.columns)
        partition_id = (
            F.col("key_range") * n_salts + F.pmod(row_hash, F.lit(n_salts))
        ).cast("int")
        packed = (
            packed.repartitionById(n_partitions, partition_id)
            .sortWithinPartitions("key_range", row_hash)
            .mapInArrow(repack_batches, packed_schema)
        )
    return (
        packed.repartitionById(n_partitions, "key_range")
        .groupBy("key_range")
        .applyInArrow(filter_shared_keys, schema)
    )


def _emit_shuffle_batches(
    chunks: Iterable[Postings], n_ranges: int
) -> Iterator[pa.RecordBatch]:
    for postings in _buffer_postings(chunks):
        sorted_postings, is_first, is_shared = _sort_by_key(postings)
        yield _pack_postings(_select_postings(sorted_postings, is_first), n_ranges, 0)
        yield _pack_postings(
            _select_postings(sorted_postings, is_shared),
            n_ranges,
            int(sorted_postings["key"].sum() % n_ranges),
        )


def _unpack_postings(arrays: pa.Table) -> Postings:
    return {
        name: arrays[name].combine_chunks().flatten().to_numpy()
        for name in arrays.column_names[1:]
    }


def _buffer_postings(chunks: Iterable[Postings]) -> Iterator[Postings]:
    buffer, count = [], 0
    for chunk in itertools.chain(chunks, [None]):
        if chunk is not None:
            buffer.append(chunk)
            count += len(chunk["key"])
        if count >= MAX_BUFFERED_POSTINGS or (chunk is None and count):
            yield {
                name: np.concatenate([postings[name] for postings in buffer])
                for name in buffer[0]
            }
            buffer, count = [], 0


def _select_postings(postings: Postings, indexer: np.ndarray) -> Postings:
    return {name: column[indexer] for name, column in postings.items()}


def _sort_by_key(postings: Postings) -> tuple[Postings, np.ndarray, np.ndarray]:
    """Return postings sorted by key, with masks for each key's first posting and for keys with differing postings."""
    sorted_postings = _select_postings(postings, np.argsort(postings["key"]))
    is_first = run_start_mask(sorted_postings["key"])
    differs_within_key = (
        np.logical_or.reduce(
            [run_start_mask(column) for column in sorted_postings.values()]
        )
        & ~is_first
    )
    group_ids = np.cumsum(is_first)
    is_shared = np.zeros(len(is_first) + 1, bool)
    is_shared[group_ids[differs_within_key]] = True
    return sorted_postings, is_first, is_shared[group_ids]


def _pack_postings(
    sorted_postings: Postings, n_ranges: int, salt: int
) -> pa.RecordBatch:
    key_range = ((sorted_postings["key"] >> 32) * n_ranges) >> 32
    starts = np.flatnonzero(run_start_mask(key_range))
    offsets = pa.array(np.append(starts, len(key_range)), pa.int32())
    arrays = {
        name: pa.ListArray.from_arrays(offsets, column)
        for name, column in sorted_postings.items()
    }
    return pa.record_batch(
        {"key_range": ((key_range[starts] + salt) % n_ranges).astype(np.int32)} | arrays
    )
