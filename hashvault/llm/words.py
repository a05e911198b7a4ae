"""Word and word-sequence hashes of Arrow text columns, computed a slice at a time.

A word is a run of bytes other than the ASCII blank and the control characters tab
to carriage return, so it never depends on a locale. Equal words have equal 64-bit
hashes in every process. Nothing here looks at more than one slice of a batch, so
memory follows the slice size (or the longest single text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Some arrays hold eight bytes for each byte of a slice.
SLICE_BYTES = 500_000

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[str, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (so sums of hashes stay well spread)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_CODES = BYTE_CODES.copy()
_LOWER_CODES[65:91] = BYTE_CODES[97:123]


def _power_table(name: str, base: np.uint64, size: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        np.multiply.accumulate(table, out=table)
        if size <= 4 * SLICE_BYTES:  # tables for a rare huge text are not kept
            _powers[name] = table
    return table


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of every codes[start:end]; equal content gives equal hashes at any position."""
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * _power_table("up", _BASE, len(codes))[: len(codes)], out=sums[1:])
    spans = sums[ends] - sums[starts]
    spans *= _power_table("down", _BASE_INVERSE, len(codes) + 1)[starts]
    return mix(spans)


@dataclass
class Words:
    """The words of some texts: word i is data[starts[i]:ends[i]]; text d has the words
    first[d]:first[d + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def window_starts(self, size: int) -> np.ndarray:
        """Word positions where a window of `size` words fits into its text."""
        ends = np.repeat(self.first[1:], self.counts)
        return np.flatnonzero(np.arange(len(self.hashes)) + size <= ends)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column laid end to end, and where each text begins (null: empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_words(column: pa.Array, lower: bool = False) -> Words:
    """The words of a text column with their hashes; `lower` takes A-Z as a-z."""
    data, bounds = text_bytes(column)
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(_BLANK[data], out=inside[1:-1])
    # A word also starts and ends where its text does.
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    begins[edges] |= inside[1:-1][edges]
    stops[edges - 1] |= inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    codes = (_LOWER_CODES if lower else BYTE_CODES)[data]
    return Words(data, starts, ends, span_hashes(codes, starts, ends), np.searchsorted(starts, bounds))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cuts batches into runs of rows whose texts hold about SLICE_BYTES (one row at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes.astype(np.int64)) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for begin, end in zip(cuts, cuts[1:]):
            if end > begin:
                yield batch.slice(begin, end - begin)


def signed(values: np.ndarray) -> np.ndarray:
    """Unsigned hashes as the signed 64-bit integers that Spark stores."""
    return values.view(np.int64)


def list_array(values: np.ndarray, first: np.ndarray) -> pa.ListArray:
    """One list per text from flat values and the position where each text's values begin."""
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values))
