"""Remove byte spans from texts."""

import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.arrays import split_batches
from cohortloom.llm.documents import KEY

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove each span's UTF-8 byte range ``[start, end)`` from the text with the same ``KEY``.

    For each row of ``texts``, returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, the removed ``spans``
    (merged where overlapping or adjacent) and the remaining bytes in ``kept``.
    """
    doc_spans = spans.groupBy(*KEY).agg(
        F.sort_array(F.collect_list(F.array("start", "end"))).alias("spans")
    )
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return (
        texts.join(doc_spans, KEY, "left")
        .select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), "spans")
        .mapInArrow(
            _remove_spans_from_batches,
            "doc_id long, spans array<struct<start: int, end: int>>, kept binary",
        )
        .select(
            "doc_id",
            (F.length("kept") + n_removed).alias("n_bytes"),
            n_removed.alias("n_removed"),
            F.array_size("spans").cast("long").alias("n_spans"),
            "spans",
            "kept",
        )
    )


def _merge_spans(ordered: list[list[int]] | None) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in ordered or []:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remaining_bytes(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    offsets = [0, *itertools.chain.from_iterable(spans), len(text)]
    return b"".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        spans = list(map(_merge_spans, batch["spans"].to_pylist()))
        remaining = pa.array(
            map(_remaining_bytes, batch["text"].to_pylist(), spans), pa.binary()
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "spans": pa.array(spans, _SPANS_TYPE),
                "kept": remaining,
            }
        )
