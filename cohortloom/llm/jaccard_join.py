"""Exact Jaccard similarity self-join of documents, using parity sketches and the pigeonhole principle.

Each shingle flips the bit indexed by its hash in a 2^64-bit sketch, so the Hamming distance between two sketches is at
most the size of their sets' symmetric difference. A sketch is split into parts, each XOR-folded into one 64-bit word.
Similar sets differ in fewer elements than there are parts, so several parts must match exactly, and an equi-join on the
parts finds every similar pair. The number of parts depends on the size band. Candidates are filtered by the Hamming
distance of their full sketches, folded to a few bits per shingle, and then verified on their 64-bit shingle hash sets.

Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer words than the shingle width yields one
shingle. Null, empty and blank texts yield none and match nothing. Every input row gets a result, including duplicates.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortloom.llm.arrays import (
    run_offsets,
    combine,
    run_indices,
    concat_ranges,
    iter_text_slices,
)
from cohortloom.llm.documents import (
    KEY,
    digest,
    select_keyed_texts,
    with_first_of_class,
    exclude_by_key,
)
from cohortloom.llm.linking import SimilarityConfig
from cohortloom.llm.near_copies import BLOCK_TEXTS, find_similarity_components
from cohortloom.storage.folders import materialize, scratch_scope

# Band b holds sets of up to 2^b shingles that fit no lower band. The low bits of a join key store its band.
_LOWEST_BAND, _BAND_MASK = 7, 63
# Similar sets in band b share at least 2^(b - 3) of the parts they emit as join keys.
_AGREEMENT_SHIFT = 3
_MAX_PART_COUNT = 255


class ParityKeyScheme(NamedTuple):
    """Generates join keys from the parts of a parity sketch."""

    similarity: SimilarityConfig

    def most_different(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference of two similar sets when the smaller has at most ``sizes`` elements."""
        numerator, denominator = self.similarity.threshold.as_integer_ratio()
        return sizes * (denominator - numerator) // numerator

    def keys(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        shingle_sets = self.similarity.sets(texts)
        rows, bands = self._bands(shingle_sets.sizes)
        sizes = shingle_sets.sizes[rows]
        max_sizes = 1 << bands
        min_shared_parts = max_sizes >> _AGREEMENT_SHIFT
        n_parts = self.most_different(max_sizes) + min_shared_parts
        part_offsets = run_offsets(n_parts)

        shingles = shingle_sets.values[concat_ranges(shingle_sets.bounds[rows], sizes)]
        part_indices = (
            (shingles >> 33).view(np.int64) * np.repeat(n_parts, sizes) >> 31
        ) + np.repeat(part_offsets[:-1], sizes)
        parities = np.zeros(part_offsets[-1], np.uint64)
        np.bitwise_xor.at(parities, part_indices, shingles)

        # Equal parts have equal shingle counts, so it is enough to emit the largest, which rarely collide by chance.
        part_sizes = np.minimum(
            np.bincount(part_indices, minlength=len(parities)), _MAX_PART_COUNT
        )
        sorted_parts = np.sort(
            run_indices(n_parts) << 40
            | (_MAX_PART_COUNT - part_sizes) << 32
            | concat_ranges(0, n_parts)
        )
        n_keys = self.most_different(np.minimum(sizes, max_sizes)) + min_shared_parts
        selected_parts = (
            sorted_parts[concat_ranges(part_offsets[:-1], n_keys)] & 0xFFFFFFFF
        )
        keys = combine(
            selected_parts + 1,
            parities[selected_parts + np.repeat(part_offsets[:-1], n_keys)],
        ).view(np.int64)
        return keys & ~_BAND_MASK | np.repeat(bands, n_keys), np.repeat(rows, n_keys)

    def spare_keys(self, key: Column) -> Column:
        return (
            F.pow(F.lit(2), key.bitwiseAND(_BAND_MASK) - _AGREEMENT_SHIFT).cast("int")
            - 1
        )

    def _bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign each set to its own band and any lower band that could hold a match, as pairs join in the lower one."""
        numerator, denominator = self.similarity.threshold.as_integer_ratio()
        max_band, min_band = (
            np.maximum(np.frexp(size - 1)[1], _LOWEST_BAND)
            for size in (sizes, -(-sizes * numerator // denominator))
        )
        n_bands = np.where(sizes > 0, max_band - min_band + 1, 0)
        return run_indices(n_bands), concat_ranges(min_band, n_bands)


def find_jaccard_components(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ID in its connected component.

    Two documents are connected if the Jaccard similarity of their ``width``-word shingles is at least ``threshold``.
    The output also includes ``kept``, which marks the first document of each component, and the ``KEY`` columns.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    similarity = SimilarityConfig(width, Fraction(str(threshold)))
    texts = select_keyed_texts(documents)

    @F.arrow_udf("long")
    def count_shingles(batch: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    similarity.sets(batch[row_slice]).sizes
                    for row_slice in iter_text_slices(batch)
                ]
            )
        )

    with scratch_scope() as persist_result:
        doc_stats = materialize(
            texts.select(
                *KEY, "doc_id", count_shingles("text").alias("n_shingles"), digest()
            ).withColumn("digest", F.when(F.col("n_shingles") > 0, F.col("digest")))
        )
        # A set emits fewer join keys than it has shingles, unless it is very small or the threshold is low.
        max_keys = F.col("n_shingles") * (0.5 / threshold**2) + (
            1 << _LOWEST_BAND - _AGREEMENT_SHIFT
        )
        components = find_similarity_components(
            texts,
            ParityKeyScheme(similarity),
            doc_stats.agg(F.sum(max_keys)).first()[0] or 0,
            block_texts,
        )
        sort_key = F.struct(*KEY, "doc_id")
        result_cols = F.col("first.doc_id").alias("component_id"), (
            F.col("first") == sort_key
        ).alias("kept")
        return persist_result(
            with_first_of_class(doc_stats, sort_key, components).select(
                "doc_id", "n_shingles", *result_cols, *KEY
            )
        )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the first row of each connected component of near-duplicates, preserving all columns."""
    return exclude_by_key(
        documents,
        find_jaccard_components(documents, width, threshold).where(~F.col("kept")),
        once=True,
    )
