"""Linking the similar texts of one bounded block, inside a task."""

import itertools
from collections.abc import Iterator, Sequence
from fractions import Fraction
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortloom.llm.arrays import (
    Ragged,
    run_indices,
    shingle_hashes,
    split_batches,
    split_words,
)

# With this many bits, a folded sketch understates a difference near the threshold by a few hundredths.
_SKETCH_BITS_PER_SHINGLE = 8
_LINKS_PER_BATCH = 10_000


class SimilarityConfig(NamedTuple):
    """Two texts are similar if their sets of shingles of ``width`` words have at least this Jaccard similarity."""

    width: int = 5
    threshold: Fraction = Fraction(3, 4)

    def sets(self, texts: pa.Array) -> Ragged:
        """The distinct shingles of each text, as sorted 64-bit hashes."""
        return shingle_hashes(split_words(texts).hashes, self.width).distinct()

    def allows(
        self, difference: np.ndarray | int, both_sizes: np.ndarray | int
    ) -> np.ndarray | bool:
        """Whether two sets with this symmetric difference and this sum of sizes are similar."""
        above, below = self.threshold.as_integer_ratio()
        return difference * (below + above) <= both_sizes * (below - above)


def build_parity_sketches(sets: Sequence[np.ndarray]) -> np.ndarray:
    """One row of bits per set, in which each member flips one bit.

    Shared members flip the same bits, so the Hamming distance of two rows is at most their symmetric difference.
    """
    sizes = np.array([len(members) for members in sets])
    words = int(sizes.mean() * _SKETCH_BITS_PER_SHINGLE) // 64 + 1
    bits = (np.concatenate(sets) % np.uint64(64 * words)).astype(np.int64)
    sketches = np.zeros(len(sets) * words, np.uint64)
    np.bitwise_xor.at(
        sketches,
        run_indices(sizes) * words + (bits >> 6),
        np.uint64(1) << (bits & 63).astype(np.uint64),
    )
    return sketches.reshape(len(sets), words)


def find_spanning_edges(
    labels: Sequence[bytes], sets: Sequence[np.ndarray], similarity: SimilarityConfig
) -> Iterator[tuple[bytes, bytes]]:
    """Join the labels of similar sets, each to the least label that it is connected with.

    Components are grown one at a time, so sets that are already connected are never compared. The others are
    compared by sketch, and verified on the sets themselves if their sketches are near enough.
    """
    sizes = np.array([len(members) for members in sets])
    sketches = build_parity_sketches(sets)
    holders: dict[bytes, list[int]] = {}
    for index, label in enumerate(labels):
        holders.setdefault(label, []).append(index)
    is_free = np.ones(len(sets), bool)
    while len(holders) > 1:
        _, component = holders.popitem()
        is_free[component] = False
        for one in component:
            others = np.flatnonzero(is_free)
            if not len(others):
                break
            distances = np.bitwise_count(sketches[others] ^ sketches[one]).sum(
                axis=1, dtype=np.int64
            )
            for other in others[
                similarity.allows(distances, sizes[others] + sizes[one])
            ]:
                if is_free[other] and _are_similar(sets[one], sets[other], similarity):
                    joining = holders.pop(labels[other])
                    is_free[joining] = False
                    component.extend(joining)
        least, *rest = sorted({labels[index] for index in component})
        yield from ((least, label) for label in rest)


def _are_similar(
    one: np.ndarray, other: np.ndarray, similarity: SimilarityConfig
) -> bool:
    merged = np.concatenate([one, other])
    merged.sort(kind="stable")
    return similarity.allows(
        len(merged) - 2 * np.count_nonzero(merged[1:] == merged[:-1]), len(merged)
    )


def link_blocks(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """The links (``left``, ``right``) within each run of rows of one ``block``, with ``label`` and ``text``."""
    rows = itertools.chain.from_iterable(
        zip(
            batch["block"].to_pylist(),
            batch["label"].to_pylist(),
            similarity.sets(batch["text"]).lists(),
        )
        for batch in split_batches(batches)
    )
    blocks = (zip(*members) for _, members in itertools.groupby(rows, itemgetter(0)))
    links = itertools.chain.from_iterable(
        find_spanning_edges(labels, sets, similarity) for _, labels, sets in blocks
    )
    while some := list(itertools.islice(links, _LINKS_PER_BATCH)):
        yield pa.record_batch(
            [pa.array(end, pa.binary()) for end in zip(*some)], ["left", "right"]
        )
