"""Elias-Fano encoding of a non-decreasing sequence, with sampled select (Vigna, 2013).

``n`` values up to ``u`` take about ``log2(u / n) + 2.1`` bits each. The low bits of each value are stored verbatim.
Value ``i`` also sets bit ``high + i`` of a bit vector, so finding the ``i``-th set bit recovers its high bits.
The position of every 256th set bit is sampled, and select scans forward from the sample one word at a time.
"""

import struct

import numpy as np

_SAMPLE_EVERY = 256
# Header fields: value count, bit vector length in 64-bit words, and number of low bits per value.
_HEADER = struct.Struct("<IIB")


def encode(values: np.ndarray) -> bytes:
    """Encode fewer than 2**30 non-decreasing uint64 values as a header, bit vector, select samples and low bits."""
    values = np.asarray(values, np.uint64)
    if np.any(values[1:] < values[:-1]):
        raise ValueError("the values must be in ascending order")
    low_width = max(
        (int(values.max(initial=0)) // max(len(values), 1)).bit_length() - 1, 0
    )
    positions = (values >> low_width).astype(np.int64) + np.arange(len(values))
    high_bits = np.zeros((positions.max(initial=-1) // 64 + 1) * 64, bool)
    high_bits[positions] = True
    sections = (
        _pack_bits(high_bits),
        positions[::_SAMPLE_EVERY].astype("<u4").tobytes(),
        _pack_bits(_unpack_bits(values)[:, :low_width]),
    )
    return _HEADER.pack(len(values), len(high_bits) // 64, low_width) + b"".join(
        sections
    )


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        words.astype("<u8")[:, None].view(np.uint8), axis=1, bitorder="little"
    )


def _pack_bits(bits: np.ndarray) -> bytes:
    return np.packbits(bits, bitorder="little").tobytes()


class EliasFano:
    """Random access to an Elias-Fano encoded sequence without fully decoding it."""

    def __init__(self, content: bytes) -> None:
        self._count, n_words, self._low_width = _HEADER.unpack_from(content)
        self._high = np.frombuffer(content, "<u8", n_words, _HEADER.size)
        self._samples = np.frombuffer(
            content, "<u4", -(-self._count // _SAMPLE_EVERY), _HEADER.size + 8 * n_words
        )
        self._low = np.frombuffer(content, np.uint8)[
            _HEADER.size + 8 * n_words + self._samples.nbytes :
        ]

    def __len__(self) -> int:
        return self._count

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        indices = np.asarray(indices, np.int64)
        if np.any((indices < 0) | (indices >= self._count)):
            raise IndexError(f"the sequence has {self._count} values")
        bit_offsets = np.arange(self._low_width)
        positions = indices[:, None] * self._low_width + bit_offsets
        low_bits = (
            ((self._low[positions >> 3] >> (positions & 7)) & 1) << bit_offsets
        ).sum(axis=1)
        return (self._set_bit(indices) - indices).astype(
            np.uint64
        ) << self._low_width | low_bits.astype(np.uint64)

    def _set_bit(self, indices: np.ndarray) -> np.ndarray:
        sample_positions = self._samples[indices // _SAMPLE_EVERY]
        to_skip = indices % _SAMPLE_EVERY
        word_indices = (sample_positions >> 6).astype(np.int64)
        words = (
            self._high[word_indices]
            >> (sample_positions & 63)
            << (sample_positions & 63)
        )
        while len(pending := np.flatnonzero(np.bitwise_count(words) <= to_skip)):
            to_skip[pending] -= np.bitwise_count(words[pending])
            word_indices[pending] += 1
            words[pending] = self._high[word_indices[pending]]
        return 64 * word_indices + (
            _unpack_bits(words).cumsum(axis=1, dtype=np.uint8) > to_skip[:, None]
        ).argmax(axis=1)
