"""Text processing within a task: Arrow batches viewed as flat NumPy byte arrays, in blocks that fit the CPU cache."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, inline, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

DOC_ID = "doc_id"
TEXT = "text"

BLOCK_BYTES = 1 << 19
HASH_CHUNK_BYTES = 1 << 15

# Odd multiplier for bit mixing (Fibonacci hashing): 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def encode_utf8(text_col: str | Column = TEXT) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(
        (col(text_col) if isinstance(text_col, str) else text_col).cast("binary"),
        lit(b""),
    )


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert the lengths of contiguous items to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mark_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals. `starts` must be sorted in ascending order."""
    ends = np.maximum.accumulate(ends)
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = starts[1:] > ends[:-1]
    return starts[is_group_start], ends[np.roll(is_group_start, -1)]


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers."""
    mixed = values.view(np.uint64) * HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed


def rolling_hashes(
    data: np.ndarray, width: int, overlap: int = 0
) -> Iterator[tuple[int, np.ndarray]]:
    """Hash every `width`-byte window, yielding `(start, hashes)` chunks that overlap by `overlap` hashes."""
    for start in range(0, len(data) - width - overlap + 1, HASH_CHUNK_BYTES):
        chunk = data[start : start + HASH_CHUNK_BYTES + overlap + width - 1]
        words64 = np.ndarray(
            len(chunk), "<u8", chunk.tobytes() + bytes(7), strides=1
        ).copy()
        hashes = np.zeros(len(chunk) - width + 1, np.uint64)
        for offset in range(0, width, 8):
            part = words64[offset : offset + len(hashes)]
            excess_bytes = offset + 8 - width
            hashes = mix_bits(
                hashes
                ^ (part << np.uint64(8 * excess_bytes) if excess_bytes > 0 else part)
            )
        yield start, hashes


def slices_by_size(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split items into consecutive slices totalling at most `max_size`. An oversized item gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array whose element `i` is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class Texts:
    """Byte strings stored in one contiguous buffer: text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | pa.ChunkedArray | Sequence[bytes]) -> Texts:
        """Create a view over binary values, which must not contain nulls."""
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        values = (
            values.cast(pa.large_binary())
            if isinstance(values, pa.Array)
            else pa.array(values, pa.large_binary())
        )
        if not len(values):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return self.cut(self.offsets[:-1], self.offsets[1:])

    @property
    def lengths(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """Return an iterator over the given byte ranges of `data`."""
        min_start = starts.min(initial=len(self.data))
        buffer = self.data[min_start : ends.max(initial=0)].tobytes()
        return map(
            buffer.__getitem__,
            map(slice, (starts - min_start).tolist(), (ends - min_start).tolist()),
        )

    def to_arrow(self) -> pa.Array:
        """Return the texts as a zero-copy Arrow array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def blocks(self, max_bytes: int = BLOCK_BYTES) -> Iterator[Texts]:
        """Yield blocks of whole texts totalling at most `max_bytes`. An oversized text gets its own block."""
        for rows in slices_by_size(self.offsets, max_bytes):
            offsets = self.offsets[rows.start : rows.stop + 1]
            yield Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position in `data`."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def lower(self) -> Texts:
        """Return the texts with ASCII letters lowercased."""
        return Texts(
            self.data
            + ((self.data >= ord("A")) & (self.data <= ord("Z"))) * np.uint8(32),
            self.offsets,
        )

    def in_word(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace."""
        return (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))

    def runs(self, byte_classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of maximal runs of the same non-zero byte class within each text."""
        boundaries = np.append(mark_group_starts(byte_classes), True)
        boundaries[self.offsets] = True
        boundaries = np.flatnonzero(boundaries)
        nonzero_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
        return boundaries[nonzero_runs], boundaries[nonzero_runs + 1]

    def words(self, byte_classes: np.ndarray | None = None) -> tuple[Texts, np.ndarray]:
        """Split the texts into words, or runs of `byte_classes`. Return those and each text's offset into them."""
        byte_classes = self.in_word() if byte_classes is None else byte_classes
        starts, ends = self.runs(byte_classes)
        return Texts(
            self.data[byte_classes != 0], lengths_to_offsets(ends - starts)
        ), np.searchsorted(starts, self.offsets)


def with_computed_text_columns(
    docs_df: DataFrame,
    compute: Callable[[Texts], Sequence],
    schema: str,
    text_col: str | Column = TEXT,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to one block of whole texts at a time.

    Only the text column is sent to Python, and there is no shuffle. Existing columns with the same names are replaced.
    """
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct))

    def to_struct_array(columns: Sequence) -> pa.Array:
        arrays = [
            pa.array(column).cast(field.type)
            for column, field in zip(columns, fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    def compute_columns(batch):
        return pa.concat_arrays(
            [to_struct_array(compute(block)) for block in Texts.of(batch).blocks()]
        )

    # Wrapping the UDF in a generator stops Spark from evaluating it twice if a later filter uses the new columns.
    return docs_df.drop(*struct.names).select(
        "*", inline(array(arrow_udf(compute_columns, struct)(encode_utf8(text_col))))
    )
