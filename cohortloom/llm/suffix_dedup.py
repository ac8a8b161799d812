"""Exact substring deduplication using suffix arrays over shards of the corpus.

A window is the substring of ``length`` bytes at a given position. Its anchor (minimizer) is the minimum hash of its
short substrings, so equal windows have the same anchor. Consecutive windows with the same anchor form a segment, and
segments are partitioned into shards by anchor. All occurrences of a window are therefore in one shard, whose suffix
and LCP arrays identify the first. Hashes are only used for partitioning; matching compares bytes, so it is exact.

Segments with a unique anchor are not shuffled, and identical segments are reduced to their first occurrence. Segments
of a skewed anchor that would overflow a shard are split again by longer anchors, down to single windows if necessary.

Texts are treated as UTF-8 bytes, and null as empty. Occurrences are ordered by ``doc_id`` (nulls last), then by offset
within the text. Rows with the same id and text count as one document, but every input row produces an output row.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.llm import arrays
from cohortloom.llm.documents import (
    KEY,
    KEY_SCHEMA,
    select_keyed_texts,
    count_text_bytes,
)
from cohortloom.llm.postings import Postings, find_colliding_postings
from cohortloom.llm.spans import remove_spans
from cohortloom.llm.suffix_array import permuted_lcp, suffix_array
from cohortloom.operators.salting import balanced_join
from cohortloom.session import shuffle_partitions
from cohortloom.storage.folders import materialize, scratch_scope

# Sorting a shard takes about a hundred times its size in memory.
SHARD_BYTES = 1 << 20
_MAX_WINDOWS_PER_SEGMENT = 1024
_ANCHOR_FRACTIONS = (0.32, 0.64, 0.88, 1)
_PLACE = [*KEY, "start"]
_PLACE_SCHEMA = f"{KEY_SCHEMA}, start int"
_SEGMENT_SCHEMA = f"key long, {_PLACE_SCHEMA}, piece binary"


def remove_repeated_strings(
    documents: DataFrame, length: int = 100, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also starts earlier in the corpus.

    Each output row has ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, the removed ``spans`` and the remaining
    bytes in ``kept``. A span boundary may split a character, so ``kept`` may not be valid UTF-8.
    """
    if length < 8:
        raise ValueError("Repeated strings must be at least 8 bytes long")
    texts = select_keyed_texts(documents)
    anchor_size, *longer_sizes = sorted(
        {max(8, int(length * fraction)) for fraction in _ANCHOR_FRACTIONS}
    )
    with scratch_scope() as persist:
        collisions = find_colliding_postings(
            texts.select(*KEY, F.lit(0).alias("start"), "text"),
            lambda batch: _find_anchored_runs(batch, length, anchor_size)[0],
            f"key long, {_PLACE_SCHEMA}, windows int",
            3 * count_text_bytes(texts) / length,
        )
        runs = F.collect_set(F.struct("start", "windows", "key")).alias("runs")
        candidates = materialize(
            collisions.where("windows > 0").groupBy(*KEY).agg(runs)
        )
        segments = _split_skewed_keys(
            _get_distinct_segments(texts, candidates, length),
            length,
            longer_sizes,
            shard_bytes,
        )
        first_runs = _find_first_windows(segments, length, shard_bytes)
        duplicate_spans = persist(
            _get_duplicate_spans(
                candidates.select(*KEY, F.inline("runs")), first_runs, length
            )
        )
    return remove_spans(texts, duplicate_spans)


def _find_anchored_runs(
    batch: pa.RecordBatch, length: int, anchor_bytes: int
) -> tuple[Postings, np.ndarray]:
    """Return postings for runs of consecutive windows with the same anchor, and their byte offsets in the batch.

    A run whose anchor recurs within it may contain duplicates. It gets a second posting with zero windows so that its
    key is detected as a collision.
    """
    data = arrays.encode_utf8(batch["text"])
    hashes_per_window = length - anchor_bytes + 1
    size = len(data.values)
    words = arrays.mix64(
        arrays.sliding_uint64(np.append(data.values, np.zeros(length, np.uint8)))
    )
    hashes = arrays.ngram_hashes(words, anchor_bytes // 8, stride=8)[
        : size + hashes_per_window
    ]
    if anchor_bytes % 8:
        hashes = arrays.combine(hashes, words[anchor_bytes - 8 :][: len(hashes)])
    anchors = arrays.sliding_min(hashes, hashes_per_window)
    is_split = arrays.run_start_mask(anchors)
    anchor_repeats = np.flatnonzero(
        (hashes[hashes_per_window - 1 :] == anchors) & ~is_split
    )

    window_ends = np.maximum(data.bounds[1:] - length + 1, data.bounds[:-1])
    is_split[data.bounds] = is_split[window_ends] = True
    splits = np.flatnonzero(is_split)
    n_segments = np.append((np.diff(splits) - 1) // _MAX_WINDOWS_PER_SEGMENT + 1, 1)
    splits = (
        np.repeat(splits, n_segments)
        + arrays.concat_ranges(0, n_segments) * _MAX_WINDOWS_PER_SEGMENT
    )

    repeat_runs = np.unique(
        np.searchsorted(splits, anchor_repeats[anchor_repeats < size], "right") - 1
    )
    starts = np.append(splits[:-1], splits[repeat_runs])
    windows = np.append(np.diff(splits), np.zeros_like(repeat_runs))
    row = np.searchsorted(data.bounds, starts, "right") - 1
    postings = {
        "key": arrays.mix64(anchors[starts]).view(np.int64),
        **{name: batch[name].to_numpy()[row] for name in KEY},
        "start": (starts - data.bounds[row] + batch["start"].to_numpy()[row]).astype(
            np.int32
        ),
        "windows": windows.astype(np.int32),
    }
    within_text = starts < window_ends[row]
    return {name: column[within_text] for name, column in postings.items()}, starts[
        within_text
    ]


def _extract_segments(
    data: np.ndarray, starts: np.ndarray, windows: np.ndarray, length: int
) -> pa.Array:
    buffer = data.tobytes()
    ends = starts + windows + length - 1
    return pa.array(
        [buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def _get_first_occurrences(segments: DataFrame) -> DataFrame:
    earliest = segments.groupBy("key", "piece").agg(
        F.min(F.struct(*_PLACE)).alias("place")
    )
    return earliest.select("key", "piece", "place.*", F.length("piece").alias("size"))


def _get_distinct_segments(
    texts: DataFrame, candidates: DataFrame, length: int
) -> DataFrame:
    """Extract the bytes of each candidate run as ``piece`` and deduplicate them, keeping the first occurrence."""

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            row, (data, bounds) = batch[
                "runs"
            ].value_parent_indices().to_numpy(), arrays.encode_utf8(batch["text"])
            start, windows, key = (
                field.to_numpy() for field in batch["runs"].flatten().flatten()
            )
            location = {name: batch[name].take(row) for name in KEY} | {"start": start}
            segments = _extract_segments(data, bounds[row] + start, windows, length)
            yield pa.record_batch({"key": key} | location | {"piece": segments})

    sorted_runs = F.sort_array("runs").alias("runs")
    with_runs = texts.join(candidates, KEY).select(*KEY, "text", sorted_runs)
    with scratch_scope() as persist:
        # Materialize in between so that the texts' shuffle files are freed before the segments are shuffled.
        return persist(
            _get_first_occurrences(
                materialize(with_runs.mapInArrow(extract_runs, _SEGMENT_SCHEMA))
            )
        )


def _split_skewed_keys(
    segments: DataFrame, length: int, anchor_sizes: list[int], shard_bytes: int
) -> DataFrame:
    """Split the segments of any key that would overflow a shard by the next anchor size, covering the same windows."""

    def split_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            runs, starts = _find_anchored_runs(batch, length, anchor_sizes[0])
            windows = runs.pop("windows")
            subsegments = _extract_segments(
                arrays.encode_utf8(batch["text"]).values, starts, windows, length
            )
            yield pa.record_batch(runs | {"piece": subsegments}).filter(
                pa.array(windows > 0)
            )

    key_sizes = segments.groupBy("key").agg(F.sum("size").alias("load"))
    if (
        not anchor_sizes
        or (
            skewed_keys := materialize(key_sizes.where(F.col("load") > shard_bytes))
        ).isEmpty()
    ):
        return segments
    skewed = balanced_join(segments, skewed_keys, ["key"], "semi").select(
        *_PLACE, F.col("piece").alias("text")
    )
    subsegments = materialize(
        _get_first_occurrences(skewed.mapInArrow(split_segments, _SEGMENT_SCHEMA))
    )
    non_skewed = balanced_join(segments, skewed_keys, ["key"], "anti")
    return non_skewed.unionByName(
        _split_skewed_keys(subsegments, length, anchor_sizes[1:], shard_bytes)
    )


def _find_first_windows(
    segments: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Return the runs (``start``, ``windows``) of windows that are first occurrences."""
    n_partitions = shuffle_partitions(segments.sparkSession)
    n_shards = n_partitions * (
        (segments.agg(F.sum("size")).first()[0] or 0) // shard_bytes // n_partitions + 1
    )
    return (
        segments.select(
            F.pmod("key", F.lit(n_shards)).cast("int").alias("shard"), *_PLACE, "piece"
        )
        .repartitionById(n_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _find_first_windows_in_shard(shard, length),
            f"{_PLACE_SCHEMA}, windows int",
        )
    )


def _find_first_windows_in_shard(shard: pa.Table, length: int) -> pa.Table:
    # Sort in corpus order so that a window's first occurrence has the lowest offset in the shard.
    shard = shard.sort_by([(name, "ascending") for name in _PLACE])
    text, bounds = arrays.encode_utf8(shard["piece"].combine_chunks())
    suffixes = suffix_array(text)
    is_group_start = permuted_lcp(text, suffixes) < length

    is_window = np.zeros(len(text), bool)
    is_window[arrays.concat_ranges(bounds[:-1], np.diff(bounds) - length + 1)] = True
    ranks = np.flatnonzero(is_window[suffixes])
    groups = np.cumsum(is_group_start[suffixes], dtype=np.int32)[ranks]
    is_first = np.zeros(len(text), bool)
    is_first[
        np.minimum.reduceat(
            suffixes[ranks], np.flatnonzero(arrays.run_start_mask(groups))
        )
    ] = True

    edges = np.flatnonzero(np.diff(is_first, prepend=False))
    row = np.searchsorted(bounds, edges[::2], "right") - 1
    runs = {
        "start": shard["start"].to_numpy()[row] + edges[::2] - bounds[row],
        "windows": edges[1::2] - edges[::2],
    }
    return pa.table(
        {name: shard[name].take(row) for name in KEY}
        | {name: column.astype(np.int32) for name, column in runs.items()}
    )


def _get_duplicate_spans(
    candidate_runs: DataFrame, first_runs: DataFrame, length: int
) -> DataFrame:
    """Return the byte spans covered by candidate windows that are not first occurrences."""

    def to_boundary_deltas(runs: DataFrame, sign: int) -> DataFrame:
        deltas = F.stack(
            F.lit(2),
            "start",
            F.lit(sign),
            F.col("start") + F.col("windows"),
            F.lit(-sign),
        )
        return runs.select(*KEY, deltas.alias("edge", "step"))

    edges, pair = F.col("edges"), F.col("pair")
    return (
        to_boundary_deltas(candidate_runs, 1)
        .union(to_boundary_deltas(first_runs, -1))
        .groupBy(*KEY, "edge")
        .agg(F.sum("step").alias("step"))
        .where("step != 0")
        .groupBy(*KEY)
        .agg(F.sort_array(F.collect_list("edge")).alias("edges"))
        .withColumn(
            "pair", F.explode(F.sequence(F.lit(0), F.array_size(edges) - 1, F.lit(2)))
        )
        .select(
            *KEY,
            edges[pair].alias("start"),
            (edges[pair + 1] + length - 1).alias("end"),
        )
    )
