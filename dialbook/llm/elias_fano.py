"""Elias-Fano encoding of a sorted sequence, with a sampled select index for random access.

Each value is split into high and low bits. The low bits are stored verbatim. The high part sets bit
``high + index`` in a bit vector, so it can be recovered from the position of the ``index``-th set
bit. Encoding ``n`` values up to ``u`` takes about ``2 + log2(u / n)`` bits per value.
"""

import struct
from dataclasses import dataclass
from typing import BinaryIO, Self

import numpy as np

# Storing the position of every 256th set bit in 32 bits adds 1/8 bit of overhead per value.
_SAMPLE_INTERVAL = 256

# Value count, low bits per value, and the byte sizes of the low, high and sample sections.
_HEADER_FORMAT = "<IBIII"


@dataclass(frozen=True)
class EliasFano:
    """A compressed, non-decreasing sequence of unsigned 64-bit integers."""

    count: int
    low_bits: int
    lows: np.ndarray
    highs: np.ndarray
    samples: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Self:
        """Encode sorted values."""
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("values must not decrease")
        count = len(values)
        max_value = int(values.max(initial=0))
        low_bits = max((max_value // max(count, 1)).bit_length() - 1, 0)
        lows = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & 1
        positions = (values >> low_bits).astype(np.int64) + np.arange(count)
        highs = np.zeros((max_value >> low_bits) + count, bool)
        highs[positions] = True
        samples = positions[::_SAMPLE_INTERVAL].astype("<u4")
        return cls(
            count, low_bits, np.packbits(lows.astype(bool)), np.packbits(highs), samples
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> Self:
        """Deserialize a sequence produced by :meth:`to_bytes`."""
        count, low_bits, *sizes = struct.unpack(
            _HEADER_FORMAT, stream.read(struct.calcsize(_HEADER_FORMAT))
        )
        lows, highs, samples = (
            np.frombuffer(stream.read(size), np.uint8) for size in sizes
        )
        return cls(count, low_bits, lows, highs, samples.view("<u4"))

    def to_bytes(self) -> bytes:
        """Serialize the sequence as a header followed by the low, high and sample sections."""
        sections = [
            section.tobytes() for section in (self.lows, self.highs, self.samples)
        ]
        header = struct.pack(
            _HEADER_FORMAT, self.count, self.low_bits, *map(len, sections)
        )
        return b"".join([header, *sections])

    def values(self, start: int, stop: int) -> np.ndarray:
        """Decode the values in the index range ``[start, stop)``, reading only nearby bits."""
        if not 0 <= start < stop <= self.count:
            raise IndexError(f"no values {start} to {stop} among {self.count}")
        highs = (self._select(start, stop) - np.arange(start, stop)).astype(np.uint64)
        bits = _unpack_bits(self.lows, start * self.low_bits, stop * self.low_bits)
        bit_weights = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        return (highs << self.low_bits) | (
            bits.reshape(stop - start, self.low_bits) @ bit_weights
        )

    def _select(self, start: int, stop: int) -> np.ndarray:
        """Locate the set bits of rank ``[start, stop)`` by scanning between the enclosing samples."""
        start_sample, skip = divmod(start, _SAMPLE_INTERVAL)
        stop_sample = (stop - 1) // _SAMPLE_INTERVAL + 1
        start_bit = int(self.samples[start_sample])
        stop_bit = (
            int(self.samples[stop_sample])
            if stop_sample < len(self.samples)
            else 8 * len(self.highs)
        )
        return (
            start_bit
            + np.flatnonzero(_unpack_bits(self.highs, start_bit, stop_bit))[
                skip : skip + stop - start
            ]
        )


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : (stop + 7) // 8])[start % 8 :][
        : stop - start
    ]
