"""NumPy helpers for work on a batch of texts inside a task."""

import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortloom.llm.documents import WHITE_SPACE

# Working arrays are some tens of times the size of their text. At this size they stay in the processor's cache.
SLICE_BYTES = 256 << 10
SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def make_normalization_table(separators: str) -> bytes:
    """A table for ``bytes.translate`` that lower-cases A to Z and turns the ASCII ``separators`` into spaces."""
    return bytes(
        SPACE if chr(byte) in separators else byte for byte in range(256)
    ).lower()


WHITESPACE_TABLE = make_normalization_table(WHITE_SPACE)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the SplitMix64 finaliser)."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of two integers, in this order."""
    return mix64(
        first.astype(np.uint64, copy=False) * _HASH_MULTIPLIER
        + second.astype(np.uint64, copy=False)
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def run_offsets(counts: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``range(start, start + count)`` for each start and count, one after the other."""
    bounds = run_offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def run_indices(counts: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs of these lengths, the number of its run."""
    return np.repeat(np.arange(len(counts)), counts)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value is the first, or unlike the one before it."""
    flags = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=flags[1:])
    return flags


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of whole texts with about ``limit`` bytes each. The texts must not be null."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + 1)
    return itertools.starmap(
        slice,
        itertools.pairwise(
            [*np.flatnonzero(run_start_mask(ends // limit)), len(texts)]
        ),
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches with about ``limit`` bytes of ``text``."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_text_slices(batch["text"], limit)
    )


class Ragged(NamedTuple):
    """One list per text: that of text ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def lists(self) -> list[np.ndarray]:
        return [
            self.values[start:end]
            for start, end in itertools.pairwise(self.bounds.tolist())
        ]

    def sums(self) -> np.ndarray:
        filled = np.flatnonzero(self.sizes)
        totals = np.zeros(len(self.bounds) - 1)
        totals[filled] = np.add.reduceat(
            self.values, self.bounds[filled], dtype=np.float64
        )
        return totals

    def where(self, chosen: np.ndarray) -> "Ragged":
        places = np.flatnonzero(chosen)
        return Ragged(self.values[places], np.searchsorted(places, self.bounds))

    def distinct(self) -> "Ragged":
        """Each list sorted, and without repeats."""
        ordered = Ragged(self.values.copy(), self.bounds)
        for values in ordered.lists():
            values.sort()
        is_new = run_start_mask(ordered.values)
        is_new[self.bounds[:-1][self.sizes > 0]] = True
        return ordered.where(is_new)


def encode_utf8(texts: pa.Array, ending: bytes = b"") -> Ragged:
    """The bytes of each text, followed by ``ending``."""
    kind = pa.large_binary()
    ended = pc.binary_join_element_wise(
        texts.cast(kind), pa.scalar(ending, kind), pa.scalar(b"", kind)
    )
    _, offsets, data = ended.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return Ragged(np.frombuffer(data, np.uint8, bounds[-1]), bounds)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number, with zeros beyond the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


class Words(NamedTuple):
    """The 64-bit hash of each word, and where it starts and ends in ``data``: the folded texts, each with a space."""

    hashes: Ragged
    starts: np.ndarray
    ends: np.ndarray
    data: Ragged


def split_words(texts: pa.Array, table: bytes = WHITESPACE_TABLE) -> Words:
    """The words of the texts, after a ``folding``."""
    data = encode_utf8(texts, b"\n")
    folded = np.frombuffer(data.values.tobytes().translate(table), np.uint8)
    edges = np.flatnonzero(np.diff(folded != SPACE, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    lengths = ends - starts
    loads = sliding_uint64(folded)
    hashes = combine(lengths, loads[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long = np.flatnonzero(lengths > 8)
    further = (lengths[long] - 1) >> 3
    word = np.repeat(long, further)
    offset = concat_ranges(1, further) << 3
    tails = combine(
        -offset,
        loads[starts[word] + offset]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word] - offset, 8)],
    )
    hashes[long] = combine(
        hashes[long], np.add.reduceat(tails, run_offsets(further)[:-1])
    )
    return Words(
        Ragged(hashes, np.searchsorted(starts, data.bounds)),
        starts,
        ends,
        Ragged(folded, data.bounds),
    )


def ngram_hashes(words: np.ndarray, width: int, stride: int = 1) -> np.ndarray:
    """From each position on, the hash of ``width`` word hashes that lie ``stride`` apart."""
    hashes = words[: max(0, len(words) - (width - 1) * stride)].copy()
    for step in range(stride, width * stride, stride):
        hashes *= _HASH_MULTIPLIER
        hashes += words[step : step + len(hashes)]
    return mix64(hashes)


def shingle_hashes(words: Ragged, width: int) -> Ragged:
    """The hash of each run of ``width`` words. A shorter text is one shingle, and one without words has none."""
    sizes = words.sizes
    starts = words.bounds[:-1] + np.arange(len(sizes)) * (width - 1)
    padded = np.zeros(len(words.values) + len(sizes) * (width - 1), np.uint64)
    padded[concat_ranges(starts, sizes)] = words.values
    counts = np.maximum(sizes - width + 1, sizes > 0)
    return Ragged(
        ngram_hashes(padded, width)[concat_ranges(starts, counts)], run_offsets(counts)
    )
