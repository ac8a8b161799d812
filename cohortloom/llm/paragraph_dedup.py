"""Deduplicate paragraphs using MinHash LSH banding.

A paragraph is a line with at least ``min_words`` words, or consecutive shorter lines that reach that count together.
Such a run ends at a blank line, a long line or the end of the text. Paragraphs whose MinHash signatures match in a band
are joined, verified by exact Jaccard similarity and clustered into components. The first paragraph of each component,
ordered by ``doc_id`` and then position, is kept; the others are removed along with their line feeds.

Paragraph similarity misses passages that were pasted into the middle of a paragraph or wrapped differently. Every
window of ``passage_words`` words that matches an earlier one is therefore also removed, so a repeated passage of at
least that length is removed in full. Shorter, content-defined n-grams identify the candidates to compare.

Words are split on ASCII whitespace, with A-Z lowercased. Null text is treated as empty. Rows with the same id and text
count as one document rather than as duplicates of each other, and every input row produces an output row.
"""

import functools
import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.llm import arrays
from cohortloom.llm.documents import (
    KEY,
    KEY_SCHEMA,
    digest,
    select_keyed_texts,
    count_text_bytes,
    with_first_of_class,
)
from cohortloom.llm.linking import SimilarityConfig
from cohortloom.llm.near_copies import find_similarity_components
from cohortloom.llm.postings import Postings, find_colliding_postings
from cohortloom.llm.spans import remove_spans
from cohortloom.operators.salting import find_hot_keys, salted_join
from cohortloom.storage.folders import materialize, scratch_scope

MAX_HASHES = 64
_SPAN_SCHEMA = f"{KEY_SCHEMA}, start int, end int"
_HASHED_SPAN_SCHEMA = f"key long, check long, {_SPAN_SCHEMA}"
_HASH_COLUMNS = ["key", "check"]
# A low estimate, used to size shuffles.
_BYTES_PER_WORD = 5


def tune_bands(
    threshold: float, recall: float, max_hashes: int = MAX_HASHES
) -> tuple[int, int]:
    """Return the (bands, rows) with the most rows per band that achieves ``recall`` for pairs at ``threshold``."""
    for rows in range(max_hashes, 0, -1):
        bands = (
            1
            if threshold == 1
            else math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows)))
        )
        if bands * rows <= max_hashes:
            return bands, rows
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
    )


class MinHashBands(NamedTuple):
    """A join key scheme with one key per MinHash signature band. Each text must contain at least one word."""

    similarity: SimilarityConfig
    bands: int
    rows: int

    def keys(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        shingles = arrays.shingle_hashes(
            arrays.split_words(texts).hashes, self.similarity.width
        )
        # Multiplying by an odd number permutes the 32-bit values, which are already well mixed.
        seeds = np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
        multipliers = arrays.mix64(seeds).astype(np.uint32) | 1
        values = shingles.values.astype(np.uint32)
        signatures = np.array(
            [
                np.minimum.reduceat(values * factor, shingles.bounds[:-1])
                for factor in multipliers
            ]
        )
        band_ids = seeds[: self.bands, None]
        keys = functools.reduce(
            arrays.combine, signatures.reshape(self.rows, self.bands, -1), band_ids
        )
        return keys.ravel(), np.tile(np.arange(len(texts)), self.bands)

    def spare_keys(self, key: Column) -> Column:
        return F.lit(0)


def remove_repeated_paragraphs(
    documents: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.75,
    recall: float = 0.995,
    min_words: int = 20,
    passage_words: int = 50,
) -> DataFrame:
    """Remove near-duplicate paragraphs and repeated passages from the documents.

    Paragraphs of at least ``min_words`` words are near duplicates if the Jaccard similarity of their shingles of
    ``shingle_size`` words is at least ``threshold``. A pair exactly at the threshold is detected with probability
    ``recall``, and more similar pairs with higher probability.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, the removed ``spans`` and remaining ``text`` per row.
    """
    scheme = MinHashBands(
        SimilarityConfig(shingle_size, Fraction(str(threshold))),
        *tune_bands(threshold, recall),
    )
    texts = select_keyed_texts(documents)
    position = F.struct(*KEY, "start")
    estimated_words = count_text_bytes(texts) / _BYTES_PER_WORD
    with scratch_scope() as persist_result:
        passages = _find_repeated_passages(texts, passage_words, estimated_words)
        paragraphs = materialize(_split_paragraphs(texts, max(min_words, 1)))
        components = find_similarity_components(
            paragraphs, scheme, estimated_words / max(min_words, 1) * scheme.bands
        )
        paragraph_spans = materialize(paragraphs.select(*KEY, "start", "end", digest()))
        duplicates = with_first_of_class(paragraph_spans, position, components).where(
            F.col("first") != position
        )
        duplicate_spans = persist_result(
            duplicates.select(*KEY, "start", "end").union(passages)
        )
    return (
        remove_spans(texts, duplicate_spans)
        .withColumn("text", F.col("kept").cast("string"))
        .drop("kept")
    )


def _split_paragraphs(texts: DataFrame, min_words: int) -> DataFrame:
    """Return each paragraph's ``text`` and byte span, including its trailing line feed."""

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        data = arrays.encode_utf8(batch["text"], b"\n")
        in_word = (
            np.frombuffer(
                data.values.tobytes().translate(arrays.WHITESPACE_TABLE), np.uint8
            )
            != arrays.SPACE
        )
        bounds = np.append(0, np.flatnonzero(data.values == ord("\n")) + 1)
        word_ends = np.flatnonzero(in_word[:-1] > in_word[1:])
        words_per_line = np.diff(np.searchsorted(word_ends, bounds))
        is_short = (words_per_line > 0) & (words_per_line < min_words)
        interior_bounds = bounds[1:-1][is_short[:-1] & is_short[1:]]
        bounds = np.union1d(np.setdiff1d(bounds, interior_bounds), data.bounds)
        paragraph_indices = np.flatnonzero(
            np.diff(np.searchsorted(word_ends, bounds)) >= min_words
        )
        chunks = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data.values)
        )
        spans = _to_document_spans(
            batch, data.bounds, bounds[paragraph_indices], bounds[paragraph_indices + 1]
        )
        return pa.record_batch(
            spans | {"text": chunks.take(paragraph_indices).cast(pa.string())}
        )

    return texts.select(*KEY, "text").mapInArrow(
        lambda batches: map(split_batch, arrays.split_batches(batches)),
        f"{_SPAN_SCHEMA}, text string",
    )


def _to_document_spans(
    batch: pa.RecordBatch, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Postings:
    """Convert batch-relative byte spans to document-relative spans, excluding the line feed appended to each text."""
    row_indices = np.searchsorted(bounds, starts, "right") - 1
    offsets = {"start": starts, "end": np.minimum(ends, bounds[row_indices + 1] - 1)}
    return {name: batch[name].to_numpy()[row_indices] for name in KEY} | {
        name: (offset - bounds[row_indices]).astype(np.int32)
        for name, offset in offsets.items()
    }


def _find_repeated_passages(
    texts: DataFrame, passage_words: int, total_words: float
) -> DataFrame:
    """Return spans covering exactly the windows of ``passage_words`` words that duplicate an earlier window.

    A segment identical to an earlier one is marked as a duplicate in full. The remaining segments are compared window
    by window if their fingerprint also occurs in a different segment.
    """
    with scratch_scope() as persist_result:
        segments = materialize(
            _find_candidate_segments(texts, passage_words, total_words)
        )
        distinct = materialize(_get_first_occurrences(segments))
        shared_keys = materialize(distinct.groupBy("key").count().where("count > 1"))
        colliding = salted_join(
            distinct,
            shared_keys.select("key"),
            ["key"],
            find_hot_keys(shared_keys, ["key"]),
            "semi",
        )
        candidates = materialize(colliding.select("first.*"))
        windows = materialize(_find_candidate_windows(texts, candidates, passage_words))
        return persist_result(
            _get_duplicate_spans(segments, distinct).union(
                _get_duplicate_spans(
                    windows, materialize(_get_first_occurrences(windows))
                )
            )
        )


def _get_first_occurrences(spans: DataFrame) -> DataFrame:
    """Group spans by their hashes and return each group's ``first`` span and ``count``."""
    first_span = F.min(F.struct(*KEY, "start", "end"))
    return spans.groupBy(*_HASH_COLUMNS).agg(
        first_span.alias("first"), F.count("*").alias("count")
    )


def _get_duplicate_spans(spans: DataFrame, first_spans: DataFrame) -> DataFrame:
    """Return all spans except the first occurrence of each hash pair."""
    matches = salted_join(
        spans,
        first_spans.where("count > 1"),
        _HASH_COLUMNS,
        find_hot_keys(first_spans, _HASH_COLUMNS),
    )
    return matches.where(F.col("first") != F.struct(*KEY, "start", "end")).select(
        *KEY, "start", "end"
    )


def _find_candidate_segments(
    texts: DataFrame, passage_words: int, total_words: float
) -> DataFrame:
    """Return the span, fingerprint (``key``) and content hash (``check``) of segments with a repeated fingerprint.

    A window's fingerprint is its minimum-hash n-gram (winnowing), so identical windows have the same fingerprint at the
    same offset. A segment is a run of consecutive windows that select the same n-gram occurrence.
    """
    ngram_size = passage_words // 2 + 1
    ngrams_per_window = passage_words - ngram_size + 1

    def build_postings(batch: pa.RecordBatch) -> Postings:
        words = arrays.split_words(batch["text"])
        hashes = arrays.ngram_hashes(words.hashes.values, ngram_size)
        window_minima = arrays.sliding_min(
            hashes.view(np.int64) << 32 | np.arange(len(hashes)), ngrams_per_window
        )
        windows = arrays.concat_ranges(
            words.hashes.bounds[:-1],
            np.maximum(words.hashes.sizes - passage_words + 1, 0),
        )
        min_indices = window_minima[windows] & 0xFFFFFFFF
        bounds = np.append(
            np.flatnonzero(arrays.run_start_mask(min_indices)), len(min_indices)
        )
        first_word = windows[bounds[:-1]]
        last_word = windows[bounds[1:] - 1] + passage_words - 1
        # The first and last n-grams together cover the whole window.
        checksums = np.add.reduceat(
            arrays.combine(hashes[windows], hashes[windows + ngrams_per_window - 1]),
            bounds[:-1],
        )
        spans = _to_document_spans(
            batch, words.data.bounds, words.starts[first_word], words.ends[last_word]
        )
        return {
            "key": hashes[min_indices[bounds[:-1]]].view(np.int64),
            "check": checksums.view(np.int64),
        } | spans

    return find_colliding_postings(
        texts.select(*KEY, "text"),
        build_postings,
        _HASHED_SPAN_SCHEMA,
        2 * total_words / (ngrams_per_window + 1),
    )


def _find_candidate_windows(
    texts: DataFrame, segments: DataFrame, passage_words: int
) -> DataFrame:
    """Return the span and two hashes of each potentially duplicated window in the materialized ``segments``."""

    def build_postings(batch: pa.RecordBatch) -> Postings:
        words = arrays.split_words(batch["text"])
        doc_starts = np.repeat(
            words.data.bounds[:-1], batch["pieces"].value_lengths().to_numpy()
        )
        starts, ends = (
            np.searchsorted(words.starts, doc_starts + offset.to_numpy())
            for offset in batch["pieces"].flatten().flatten()
        )
        first_word = arrays.concat_ranges(starts, ends - starts - passage_words + 1)
        hashes = {
            name: arrays.ngram_hashes(values, passage_words)[first_word].view(np.int64)
            for name, values in zip(
                _HASH_COLUMNS, (words.hashes.values, arrays.mix64(words.hashes.values))
            )
        }
        return hashes | _to_document_spans(
            batch,
            words.data.bounds,
            words.starts[first_word],
            words.ends[first_word + passage_words - 1],
        )

    doc_segments = segments.groupBy(*KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("pieces")
    )
    candidates = texts.select(*KEY, "text").join(doc_segments, KEY)
    return find_colliding_postings(
        candidates,
        build_postings,
        _HASHED_SPAN_SCHEMA,
        segments.count() * passage_words / 2,
    )
