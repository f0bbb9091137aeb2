"""Ragged arrays: variable-length rows in a flat NumPy array, used to process Arrow batches."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Ragged(NamedTuple):
    """A ragged array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Offsets start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Build from the bytes of an Arrow string or binary array. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build from an Arrow array of numeric lists. Null lists become empty rows."""
        sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(
            pc.list_flatten(lists).to_numpy(zero_copy_only=False),
            sizes_to_offsets(sizes),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def rows(self) -> Iterator[np.ndarray]:
        """Iterate over the rows as array views."""
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def sums(self, dtype: type = np.int64) -> np.ndarray:
        """Return the sum of each row."""
        non_empty = self.sizes > 0
        totals = np.zeros(len(non_empty), dtype)
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select the rows at ``indices``, in the given order."""
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        return Ragged(
            self.values[concat_ranges(self.offsets[indices], sizes)],
            sizes_to_offsets(sizes),
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values within each row by a boolean ``mask``."""
        return Ragged(
            self.values[mask], sizes_to_offsets(Ragged(mask, self.offsets).sums())
        )

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        buffers = [
            self.offsets * self.values.itemsize,
            np.ascontiguousarray(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(self.offsets) - 1,
            [None, *map(pa.py_buffer, buffers)],
        )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_runs(hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Combine each non-empty run of consecutive ``hashes`` into one order-sensitive hash."""
    result = mix64(hashes[starts])
    for step in range(1, sizes.max(initial=0)):
        active_runs = (
            slice(None) if step < sizes.min() else np.flatnonzero(sizes > step)
        )
        result[active_runs] = mix64(
            result[active_runs] + hashes[starts[active_runs] + step]
        )
    return result


def split_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Split on ASCII whitespace and return each text's word indices and the batch vocabulary."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    dict_encoded = word_lists.flatten().dictionary_encode()
    word_ids = Ragged(
        dict_encoded.indices.to_numpy(),
        sizes_to_offsets(word_lists.value_lengths().to_numpy()),
    )
    non_empty = pc.binary_length(dict_encoded.dictionary).to_numpy() > 0
    return word_ids.where(non_empty[word_ids.values]), dict_encoded.dictionary
