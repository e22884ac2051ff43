"""Patched frame-of-reference coding of unsigned 32-bit integers.

Values go in blocks of BLOCK. Each block stores its minimum and, in a fixed bit
width, how far each value lies above it. The width holds a chosen percentile of
the block; the few values it is too narrow for keep their low bits in place and
their high bits in an exception list. Block starts are indexed, so any range
of values is read without decoding what comes before it.

Layout (little-endian): magic "PFR1", value count u64, block count u32, then per
block its start in the body u64, minimum u32, width u8 and exception count u16;
then the body: per block the packed bits, exception positions u16 and high bits u32.
"""

from __future__ import annotations

import struct

import numpy as np

BLOCK = 512
PERCENTILE = 95
SLAB = 128  # blocks worked on at once, so that intermediate arrays stay in the processor's cache
MAGIC = b"PFR1"
_HEAD = struct.Struct("<4sQI")
_INDEX = np.dtype([("start", "<u8"), ("minimum", "<u4"), ("width", "u1"), ("exceptions", "<u2")])


def _octets(width: int) -> int:
    return 2 if width <= 16 else 4


def _pack_bits(rows: np.ndarray, width: int) -> np.ndarray:
    """The low ``width`` bits of each value of a [blocks, BLOCK] array, packed along the rows."""
    octets = rows.astype(f"<u{_octets(width)}").view(np.uint8).reshape(*rows.shape, -1)
    bits = np.unpackbits(octets, axis=2, count=width, bitorder="little")
    return np.packbits(bits.reshape(len(rows), -1), axis=1, bitorder="little")


def _unpack_bits(packed: np.ndarray, width: int) -> np.ndarray:
    size = _octets(width)
    bits = np.zeros((len(packed), BLOCK, 8 * size), np.uint8)
    flat = np.unpackbits(packed, axis=1, count=BLOCK * width, bitorder="little")
    bits[:, :, :width] = flat.reshape(len(packed), BLOCK, width)
    return np.packbits(bits.reshape(len(packed), -1), axis=1, bitorder="little").view(f"<u{size}")


def _encode_rows(rows: np.ndarray, percentile: int) -> tuple[np.ndarray, list[bytes]]:
    """Index entries, without their starts, and bodies of a [blocks, BLOCK] array."""
    index, parts = np.zeros(len(rows), _INDEX), [b""] * len(rows)
    index["minimum"] = rows.min(1)
    rows = rows - index["minimum"][:, None]
    rank = min(BLOCK - 1, BLOCK * percentile // 100)
    index["width"] = np.frexp(np.partition(rows, rank, axis=1)[:, rank].astype(float))[1]
    widths = index["width"].astype("<u4")[:, None]
    high = np.where(widths < 32, rows >> np.minimum(widths, 31), 0)
    for width in np.unique(index["width"]).tolist():
        own = np.flatnonzero(index["width"] == width)
        for i, packed in zip(own.tolist(), _pack_bits(rows[own], width) if width else []):
            parts[i] = packed.tobytes()
    block_of, position = np.nonzero(high)
    index["exceptions"] = np.bincount(block_of, minlength=len(rows))
    ends = np.cumsum(index["exceptions"], dtype=int)
    position, high = position.astype("<u2"), high[block_of, position].astype("<u4")
    for i in np.flatnonzero(index["exceptions"]).tolist():
        a, b = ends[i] - index["exceptions"][i], ends[i]
        parts[i] += position[a:b].tobytes() + high[a:b].tobytes()
    return index, parts


def encode(values: np.ndarray, percentile: int = PERCENTILE) -> bytes:
    """Encode a one-dimensional array of unsigned 32-bit integers."""
    values = np.ascontiguousarray(values, "<u4")
    blocks = -(-len(values) // BLOCK)
    indexes, parts = [np.zeros(0, _INDEX)], []
    for at in range(0, len(values), SLAB * BLOCK):
        some = values[at:at + SLAB * BLOCK]
        if len(some) % BLOCK:
            some = np.concatenate([some, np.full(-len(some) % BLOCK, some[-1], "<u4")])
        index, bodies = _encode_rows(some.reshape(-1, BLOCK), percentile)
        indexes.append(index)
        parts += bodies
    index = np.concatenate(indexes)
    index["start"] = np.cumsum([0, *map(len, parts)])[:blocks]
    return b"".join([_HEAD.pack(MAGIC, len(values), blocks), index.tobytes(), *parts])


def length(data: bytes) -> int:
    """Number of values in ``data``."""
    return _HEAD.unpack_from(data)[1]


def decode(data: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Values ``start`` to ``stop`` of encoded ``data``, from the blocks that hold them."""
    magic, total, blocks = _HEAD.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a block-coded integer file")
    stop = total if stop is None else min(stop, total)
    if start >= stop:
        return np.zeros(0, "<u4")
    index = np.frombuffer(data, _INDEX, blocks, _HEAD.size)
    first, last = start // BLOCK, -(-stop // BLOCK)
    body = _HEAD.size + blocks * _INDEX.itemsize
    rows = [_decode_rows(data, index[at:min(at + SLAB, last)], body) for at in range(first, last, SLAB)]
    return np.concatenate(rows).reshape(-1)[start - first * BLOCK:stop - first * BLOCK]


def _decode_rows(data: bytes, index: np.ndarray, body: int) -> np.ndarray:
    """The blocks of some index entries as a [blocks, BLOCK] array."""
    rows, raw = np.zeros((len(index), BLOCK), "<u4"), np.frombuffer(data, np.uint8)
    starts = index["start"].astype(int) + body
    for width in np.unique(index["width"]).tolist():
        own = np.flatnonzero(index["width"] == width)
        if width:
            rows[own] = _unpack_bits(raw[starts[own][:, None] + np.arange(BLOCK * width // 8)], width)
    for i in np.flatnonzero(index["exceptions"]).tolist():
        n, at = int(index["exceptions"][i]), int(starts[i]) + BLOCK * int(index["width"][i]) // 8
        rows[i, np.frombuffer(data, "<u2", n, at)] |= np.frombuffer(data, "<u4", n, at + 2 * n) << np.uint32(index["width"][i])
    return rows + index["minimum"][:, None]
