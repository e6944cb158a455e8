"""File format that stores token ids as compressed byte or bit planes.

Ids are split into fixed-size blocks. Each block is transposed so that the same byte (or bit) of
every id is stored contiguously, and each resulting plane is compressed as one zstandard frame.
All numbers are little-endian. The file layout is:

    block data           the compressed planes of every block
    chunk index          int64: start offset of each plane, then the end offset of the last
    document metadata    int64 id, bool null-id flag, int64 token count
    trailer              layout, block count, document count, file signature
"""

from __future__ import annotations

import struct
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from tallyhall.llm.arrays import lengths_to_offsets

DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("unnamed", "?"), ("n_tokens", "<i8")])

_SIGNATURE = b"PLANES01"
_TRAILER = struct.Struct("<qB?qq8s")


class Layout(NamedTuple):
    block_ids: int
    id_bytes: int
    bit_planes: bool

    @property
    def planes(self) -> int:
        return self.id_bytes * (8 if self.bit_planes else 1)

    def split(self, ids: np.ndarray) -> list[np.ndarray]:
        planes = [(ids >> 8 * byte).astype(np.uint8) for byte in range(self.id_bytes)]
        if self.bit_planes:
            return [
                np.packbits(plane & (1 << bit)) for plane in planes for bit in range(8)
            ]
        return planes

    def join(self, planes: list[np.ndarray], count: int) -> np.ndarray:
        ids = np.zeros(count, np.int32)
        for plane in reversed(planes):
            ids <<= 1 if self.bit_planes else 8
            ids |= np.unpackbits(plane, count=count) if self.bit_planes else plane
        return ids


class PlaneWriter:
    """Streams documents to a file, buffering less than one block of token ids."""

    def __init__(self, out: pa.NativeFile, layout: Layout, level: int) -> None:
        self.n_tokens = 0
        self._out, self._layout = out, layout
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._waiting = np.empty(0, np.int32)
        self._plane_bytes: list[int] = []
        self._documents: list[np.ndarray] = []

    def add(self, documents: np.ndarray, ids: np.ndarray) -> None:
        self._documents.append(documents)
        self.n_tokens += len(ids)
        ids = np.concatenate([self._waiting, ids])
        block_size = self._layout.block_ids
        aligned_length = len(ids) // block_size * block_size
        for start in range(0, aligned_length, block_size):
            self._write_block(ids[start : start + block_size])
        self._waiting = ids[aligned_length:].copy()

    def finish(self) -> None:
        if len(self._waiting):
            self._write_block(self._waiting)
        documents = np.concatenate(self._documents)
        n_blocks = len(self._plane_bytes) // self._layout.planes
        self._out.write(lengths_to_offsets(self._plane_bytes).astype("<i8").tobytes())
        self._out.write(documents.tobytes())
        self._out.write(
            _TRAILER.pack(*self._layout, n_blocks, len(documents), _SIGNATURE)
        )

    def _write_block(self, ids: np.ndarray) -> None:
        for plane in self._layout.split(ids):
            self._plane_bytes.append(self._out.write(self._compressor.compress(plane)))


class PlaneReader:
    """Reads arbitrary ranges of token ids, decompressing only the blocks that overlap them."""

    def __init__(self, file: pa.NativeFile) -> None:
        trailer_offset = file.size() - _TRAILER.size
        trailer = file.read_at(_TRAILER.size, max(trailer_offset, 0))
        if trailer_offset < 0 or not trailer.endswith(_SIGNATURE):
            raise ValueError("This is not a complete token file.")
        *layout_fields, n_blocks, n_documents, _ = _TRAILER.unpack(trailer)
        self._file = file
        self._layout = Layout(*layout_fields)
        n_index_entries = n_blocks * self._layout.planes + 1
        footer_bytes = 8 * n_index_entries + DOCUMENT_DTYPE.itemsize * n_documents
        footer = file.read_at(footer_bytes, trailer_offset - footer_bytes)
        self._index = np.frombuffer(footer, "<i8", n_index_entries)
        self._decompressor = zstandard.ZstdDecompressor()
        self.documents = np.frombuffer(
            footer, DOCUMENT_DTYPE, offset=8 * n_index_entries
        )
        self.offsets = lengths_to_offsets(self.documents["n_tokens"])

    def read(self, start: int, stop: int) -> np.ndarray:
        block_size = self._layout.block_ids
        blocks = [
            self._block(i) for i in range(start // block_size, -(-stop // block_size))
        ]
        return np.concatenate([np.empty(0, np.int32), *blocks])[start % block_size :][
            : stop - start
        ]

    def _block(self, block_index: int) -> np.ndarray:
        layout = self._layout
        bounds = self._index[block_index * layout.planes :][: layout.planes + 1]
        compressed = np.frombuffer(
            self._file.read_at(bounds[-1] - bounds[0], bounds[0]), np.uint8
        )
        frames = np.split(compressed, bounds[1:-1] - bounds[0])
        planes = [
            np.frombuffer(self._decompressor.decompress(frame), np.uint8)
            for frame in frames
        ]
        n_remaining = self.offsets[-1] - block_index * layout.block_ids
        return layout.join(planes, min(layout.block_ids, n_remaining))
