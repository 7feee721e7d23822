"""Vectorized tokenization of text batches into offset and hash arrays, so tasks never loop over words in Python."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays take roughly 20 times the memory of the input text.
SLICE_BYTES = 1 << 19

_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
_NOT_SPACE = np.array([byte not in b" \t\n\v\f\r" for byte in range(256)])
_NOT_ASCII_MARK = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ values >> np.uint64(31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        run_indices,
        np.arange(len(run_indices)) - counts_to_offsets(counts)[run_indices],
    )


def iter_batch_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of roughly `max_bytes`."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 16
    slice_starts = np.flatnonzero(
        np.diff(counts_to_offsets(sizes)[:-1] // max_bytes, prepend=-1)
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*slice_starts.tolist(), len(texts)])
    )


def to_byte_buffer(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and offsets of a string or binary array. Nulls are treated as empty."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets. Inverse of `to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """A tokenized batch. Word i is data[starts[i]:ends[i]]; text j spans word indices bounds[j]:bounds[j + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Words:
        """Tokenize on ASCII whitespace, lowercasing ASCII letters only."""
        return cls._split(pc.ascii_lower(texts), _NOT_SPACE)

    @classmethod
    def of_letters(cls, texts: pa.Array) -> Words:
        """Tokenize into lowercased runs of Unicode letters and digits."""
        return cls._split(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
            ),
            _NOT_ASCII_MARK,
        )

    @classmethod
    def _split(cls, texts: pa.Array, is_word_byte: np.ndarray) -> Words:
        data, offsets = to_byte_buffer(texts)
        # Separate texts with a space, and pad with eight more so a 64-bit read of any word stays in bounds.
        data = np.concatenate(
            [np.insert(data, offsets[1:], 32), np.full(8, 32, np.uint8)]
        )
        word_boundaries = np.flatnonzero(
            np.diff(is_word_byte.take(data), prepend=False)
        )
        starts, ends = word_boundaries.reshape(-1, 2).T.copy()
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(starts, offsets + np.arange(len(offsets))),
        )

    def _read(self, starts: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        unaligned = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return unaligned[starts] & _PREFIX_MASKS[np.minimum(n_bytes, 8)]

    def prefix_hashes(self, lengths: tuple[int, ...]) -> list[np.ndarray]:
        """Hash every word's prefix for each byte length in `lengths` (at most 8 bytes)."""
        leading_bytes = self._read(self.starts, self.ends - self.starts)
        return [
            mix64((leading_bytes & _PREFIX_MASKS[length]) ^ mix64(np.array([length])))
            for length in lengths
        ]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        lengths = self.ends - self.starts
        hashes = mix64(self._read(self.starts, lengths)) + lengths.astype(np.uint64)
        long_word_indices = np.flatnonzero(lengths > 8)
        word_indices, chunk_indices = enumerate_runs(
            (lengths[long_word_indices] - 1) // 8
        )
        word_indices = long_word_indices[word_indices]
        offsets = 8 * (chunk_indices + 1)
        np.add.at(
            hashes,
            word_indices,
            mix64(
                self._read(
                    self.starts[word_indices] + offsets, lengths[word_indices] - offsets
                )
                ^ mix64(offsets)
            ),
        )
        return mix64(hashes)

    def numbers(self) -> np.ndarray:
        """Dictionary-encode words as positive IDs. Two words share an ID if and only if they are equal."""
        words_and_separators = from_byte_buffer(
            self.data,
            np.append(np.column_stack([self.starts, self.ends]), len(self.data)),
        )
        return words_and_separators.dictionary_encode().indices.to_numpy()[::2] + 1

    def windows(self, values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding windows of size `width` over the per-word `values`, and the window count per text.

        A text shorter than `width` produces one zero-padded window; a text with no words produces none.
        """
        n_words = np.diff(self.bounds)
        padded = np.insert(
            np.append(values, np.zeros(width, values.dtype)),
            np.repeat(self.bounds[1:], width),
            0,
        )
        n_windows = np.maximum(n_words - width + 1, n_words > 0)
        text_indices, positions = enumerate_runs(n_windows)
        return (
            np.lib.stride_tricks.sliding_window_view(padded, width)[
                self.bounds[text_indices] + text_indices * width + positions
            ],
            n_windows,
        )
