"""Text batches stored as a single UTF-8 byte array, for vectorised word splitting and hashing."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays are tens of times larger than the input text, and are fastest when they fit in the CPU cache.
SLICE_BYTES = 1 << 19

# Lookup tables marking which bytes belong to a word. Non-ASCII bytes always do.
NON_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])

CHARACTER_CLASSES = {
    "other": b"",
    "vowel": b"aeiouy",
    "consonant": b"bcdfghjklmnpqrstvwxz",
    "capital": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t",
    "line_break": b"\n\v\f\r",
    "pause": b".,;:",
    "emphasis": b"!?",
    "symbol": b"#*$%&|<>",
    # UTF-8 lead bytes of accented Latin letters, and of all scripts at higher code points.
    "accented": bytes(range(0xC3, 0xCA)),
    "other_script": bytes(range(0xCA, 0x100)),
}
_CLASS_OF_BYTE = np.array(
    [
        next(
            (
                n
                for n, members in enumerate(CHARACTER_CLASSES.values())
                if byte in members
            ),
            0,
        )
        for byte in range(256)
    ]
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def dictionary_encode(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return each value's dictionary index and the dictionary of distinct values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), encoded.dictionary


def split_into_lists(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate each group of consecutive lists delimited by ``group_offsets``."""
    return split_into_lists(
        lists.flatten(), np.diff(lists.offsets.to_numpy()[group_offsets])
    )


def row_histograms(
    rows: np.ndarray, bins: np.ndarray, row_count: int, bin_count: int
) -> np.ndarray:
    """Return a matrix with the count of each (row, bin) pair."""
    return np.bincount(
        rows * bin_count + bins, minlength=row_count * bin_count
    ).reshape(row_count, bin_count)


@dataclass(frozen=True)
class Texts:
    """A batch of UTF-8 texts, where text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Texts":
        """Build a batch from an Arrow array, treating nulls as empty strings."""
        binary = pc.fill_null(strings.cast(pa.large_binary()), b"")
        _, offset_buffer, data = binary.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def slices(self, size: int = SLICE_BYTES) -> Iterator[tuple[slice, "Texts"]]:
        """Yield (row slice, chunk) pairs of about ``size`` bytes each, without splitting any text."""
        split_points = [
            0,
            *(np.flatnonzero(np.diff(self.bounds[:-1] // size)) + 1).tolist(),
            len(self),
        ]
        for start, end in zip(split_points, split_points[1:]):
            offsets = self.bounds[start : end + 1]
            yield slice(start, end), Texts(
                self.data[offsets[0] : offsets[-1]], offsets - offsets[0]
            )

    def lowered(self) -> "Texts":
        """Return the batch with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds)

    def row_of_byte(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    def character_classes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each character's row index and its class index in ``CHARACTER_CLASSES``."""
        is_first_byte = self.data & 0xC0 != 0x80
        return self.row_of_byte()[is_first_byte], _CLASS_OF_BYTE.take(
            self.data[is_first_byte]
        )

    def words(self, is_word_byte: np.ndarray) -> "Words":
        """Split each text into maximal runs of the bytes marked in the ``is_word_byte`` lookup table."""
        in_word = is_word_byte.take(self.data)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        counts = np.diff(np.searchsorted(starts, self.bounds))
        word_texts = Texts(self.data[in_word], sizes_to_offsets(ends - starts))
        return Words(
            word_texts, starts, ends, np.repeat(np.arange(len(self)), counts), counts
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each text, deterministic across processes."""
        sizes = np.diff(self.bounds)
        indexed_bytes = (
            concat_ranges(np.ones_like(sizes), sizes) << 8 | self.data
        ).view(np.uint64)
        prefix_sums = np.concatenate(
            (np.zeros(1, np.uint64), np.cumsum(mix64(indexed_bytes * _HASH_MULTIPLIER)))
        )
        return mix64(np.diff(prefix_sums[self.bounds]))


@dataclass(frozen=True)
class Words:
    """The words of a batch in order, with their byte offsets and row indices. ``counts`` holds the words per row."""

    spelling: Texts
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    def __len__(self) -> int:
        return len(self.rows)

    def count_per_row(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words in each row. ``selection`` is a boolean mask or an index array."""
        return np.bincount(self.rows[selection], minlength=len(self.counts))

    def windows(self, size: int) -> np.ndarray:
        """Return the start index of every sliding window of ``size`` words within a single text."""
        end_rows = self.rows[size - 1 :]
        return np.flatnonzero(self.rows[: len(end_rows)] == end_rows)

    def covered(self, windows: np.ndarray, size: int) -> np.ndarray:
        """Return a mask of the words covered by any of the ``windows``."""
        mask = np.zeros(len(self), bool)
        for offset in range(size):
            mask[windows + offset] = True
        return mask

    def window_codes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return window start indices and codes, with one code per distinct (row, word sequence) pair."""
        windows = self.windows(size)
        codes, _ = dictionary_encode(self.spelling.to_arrow())
        keys = np.stack(
            [
                self.rows[windows].astype(codes.dtype),
                *(codes[windows + n] for n in range(size)),
            ],
            axis=1,
        )
        key_type = pa.binary(keys.itemsize * (size + 1))
        return (
            windows,
            dictionary_encode(
                pa.Array.from_buffers(
                    key_type, len(keys), [None, pa.py_buffer(keys.ravel())]
                )
            )[0],
        )


def window_hashes(
    word_hashes: np.ndarray, windows: np.ndarray, size: int
) -> np.ndarray:
    """Combine word hashes into a 64-bit hash for each window."""
    combined = word_hashes[windows]
    for offset in range(1, size):
        combined = combined * _HASH_MULTIPLIER + word_hashes[windows + offset]
    return mix64(combined)
