"""Token files with fixed-width bit packing.

Each id takes as many bits as the vocabulary needs. Ids are packed in blocks of
``BLOCK_IDS``; since every eight ids fill a whole number of bytes, numpy packs
and unpacks a block with a few shifts, and any range of ids is found from the
block offsets without reading what precedes it.

A file holds the blocks, then an index (document ids, first id of each
document, block offsets, all 64-bit little-endian), then a trailer with the
sizes and the bit width.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np

BLOCK_IDS = 65_536
MAGIC = b"BITPACK1"
_TRAILER = struct.Struct("<QQQQ8s")  # documents, ids, blocks, bit width, magic
#: Stands for a null document id.
NO_ID = -(1 << 63)


def bit_width(vocabulary: int) -> int:
    """Bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """``ids`` as consecutive ``width``-bit numbers, lowest bit first, padded to eight ids."""
    if len(ids) and int(ids.max()) >> width:
        raise ValueError(f"an id needs more than {width} bits")
    lanes = np.zeros(-(-len(ids) // 8) * 8, dtype=np.uint64)
    lanes[:len(ids)] = ids
    lanes = lanes.reshape(-1, 8)
    out = np.zeros((len(lanes), width), dtype=np.uint8)
    for lane in range(8):
        at, shift = divmod(lane * width, 8)
        value = lanes[:, lane] << np.uint64(shift)
        for byte in range((shift + width + 7) // 8):
            out[:, at + byte] |= ((value >> np.uint64(8 * byte)) & np.uint64(255)).astype(np.uint8)
    return out.tobytes()


def unpack(data: bytes, width: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a packed block."""
    groups = np.frombuffer(data, np.uint8).reshape(-1, width)
    out = np.zeros((len(groups), 8), dtype=np.uint32)
    for lane in range(8):
        at, shift = divmod(lane * width, 8)
        value = np.zeros(len(groups), dtype=np.uint64)
        for byte in range((shift + width + 7) // 8):
            value |= groups[:, at + byte].astype(np.uint64) << np.uint64(8 * byte)
        out[:, lane] = (value >> np.uint64(shift)) & np.uint64((1 << width) - 1)
    return out.reshape(-1)[:count]


class PackedWriter:
    """Writes documents one after another; holds one block and 16 bytes a document."""

    def __init__(self, sink: BinaryIO, width: int):
        self._sink, self.width = sink, width
        self._waiting: list[np.ndarray] = []
        self._held = self.ids = self._bytes = 0
        self._docs: list[int] = []
        self._starts: list[int] = []
        self._offsets = [0]

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self._docs.append(NO_ID if doc_id is None else doc_id)
        self._starts.append(self.ids)
        self.ids += len(ids)
        self._waiting.append(ids)
        self._held += len(ids)
        if self._held >= BLOCK_IDS:
            ready = np.concatenate(self._waiting)
            whole = len(ready) // BLOCK_IDS * BLOCK_IDS
            for i in range(0, whole, BLOCK_IDS):
                self._flush(ready[i:i + BLOCK_IDS])
            self._waiting, self._held = [ready[whole:]], len(ready) - whole

    def _flush(self, ids: np.ndarray) -> None:
        self._bytes += self._sink.write(pack(ids, self.width))
        self._offsets.append(self._bytes)

    def close(self) -> None:
        if self._held:
            self._flush(np.concatenate(self._waiting))
        for column in (self._docs, [*self._starts, self.ids], self._offsets):
            self._sink.write(np.array(column, dtype="<i8").tobytes())
        self._sink.write(_TRAILER.pack(len(self._docs), self.ids, len(self._offsets) - 1, self.width, MAGIC))


class PackedReader:
    """Random access to a packed file through any seekable source."""

    def __init__(self, source: BinaryIO):
        self._source = source
        source.seek(-_TRAILER.size, 2)
        end = source.tell()
        docs, self.ids, blocks, self.width, magic = _TRAILER.unpack(source.read(_TRAILER.size))
        if magic != MAGIC:
            raise ValueError("not a packed token file")
        source.seek(end - 8 * (2 * docs + blocks + 2))
        index = np.frombuffer(source.read(8 * (2 * docs + blocks + 2)), "<i8")
        self.doc_ids, self.starts, self._offsets = index[:docs], index[docs:2 * docs + 1], index[2 * docs + 1:]

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids from ``start`` up to ``stop``, counted over the whole file."""
        if stop <= start:
            return np.zeros(0, dtype=np.uint32)
        first, last = start // BLOCK_IDS, (stop - 1) // BLOCK_IDS
        self._source.seek(int(self._offsets[first]))
        data = self._source.read(int(self._offsets[last + 1] - self._offsets[first]))
        ids = unpack(data, self.width, min(self.ids, (last + 1) * BLOCK_IDS) - first * BLOCK_IDS)
        return ids[start - first * BLOCK_IDS:stop - first * BLOCK_IDS]

    def documents(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """Every document in turn; blocks are read a few at a time."""
        held, base = np.zeros(0, dtype=np.uint32), 0
        for doc, start, stop in zip(self.doc_ids.tolist(), self.starts[:-1].tolist(), self.starts[1:].tolist()):
            if stop > base + len(held):
                more = min(self.ids, max(stop, start + 16 * BLOCK_IDS))
                held, base = self.read(start, more), start
            yield None if doc == NO_ID else doc, held[start - base:stop - base]
