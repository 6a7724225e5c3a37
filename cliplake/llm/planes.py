"""A compressed, random-access file format for token ids that training code can read without Spark.

Token ids are split into fixed-length chunks. Each chunk is transposed into byte planes or bit planes, and each plane
is compressed separately with Zstandard. The high-order planes of token ids are nearly constant, which the compressor
could not exploit if the bytes were interleaved. All numbers are little-endian::

    planes       in chunk order, least significant plane first
    chunk index  int64 x (chunks * planes + 1): start offset of each plane, then the end offset of the last
    documents    (int64 doc_id, bool has_id, int64 length) for each document, in order
    trailer      int64 tokens, int64 documents, int32 chunk length, uint8 planes, uint8 bits per plane, magic
"""

import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard

from cliplake.llm.arrays import lengths_to_offsets
from cliplake.llm.tokens import TOKEN_ID_DTYPE

MAGIC = b"PLANES01"
_TRAILER_STRUCT = struct.Struct("<qqiBB8s")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("length", "<i8")])


class PlaneWriter:
    """Streams documents to one file, buffering only the current chunk and the chunk and document indexes."""

    def __init__(
        self,
        stream: BinaryIO,
        max_token_id: int,
        chunk_length: int,
        plane_bits: int,
        level: int,
    ) -> None:
        self.tokens = 0
        self._stream = stream
        self._chunk_length = chunk_length
        self._plane_bits = plane_bits
        self._shifts = range(0, max(max_token_id.bit_length(), 1), plane_bits)
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._waiting = np.zeros(0, TOKEN_ID_DTYPE)
        self._index = [0]
        self._documents = bytearray()

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        columns = [
            np.asarray(doc_ids.fill_null(0)),
            np.asarray(doc_ids.is_valid()),
            np.diff(offsets),
        ]
        self._documents += np.rec.fromarrays(columns, _DOCUMENT_DTYPE).tobytes()
        self.tokens += len(token_ids)
        buffered = np.concatenate([self._waiting, token_ids])
        *chunks, self._waiting = np.split(
            buffered, range(self._chunk_length, len(buffered) + 1, self._chunk_length)
        )
        for chunk in chunks:
            self._write_chunk(chunk)

    def finish(self) -> None:
        if len(self._waiting):
            self._write_chunk(self._waiting)
        self._stream.write(np.array(self._index, "<i8").tobytes() + self._documents)
        counts = self.tokens, len(self._documents) // _DOCUMENT_DTYPE.itemsize
        self._stream.write(
            _TRAILER_STRUCT.pack(
                *counts, self._chunk_length, len(self._shifts), self._plane_bits, MAGIC
            )
        )

    def _write_chunk(self, chunk: np.ndarray) -> None:
        for shift in self._shifts:
            plane = (chunk >> shift).astype(np.uint8)
            compressed = self._compressor.compress(
                np.packbits(plane & 1) if self._plane_bits == 1 else plane
            )
            self._stream.write(compressed)
            self._index.append(self._index[-1] + len(compressed))


class PlaneReader:
    """Reads any range of token ids, decompressing only the chunks it overlaps. A corrupt plane raises an error."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        stream.seek(0, 2)
        trailer_offset = stream.tell() - _TRAILER_STRUCT.size
        trailer = self._bytes(max(trailer_offset, 0), _TRAILER_STRUCT.size)
        if trailer_offset < 0 or not trailer.endswith(MAGIC):
            raise ValueError("not a complete token file")
        self.tokens, num_docs, self._chunk_length, self._planes, self._plane_bits, _ = (
            _TRAILER_STRUCT.unpack(trailer)
        )
        index_size = 8 * (-(-self.tokens // self._chunk_length) * self._planes + 1)
        footer_size = index_size + num_docs * _DOCUMENT_DTYPE.itemsize
        footer = self._bytes(trailer_offset - footer_size, footer_size)
        self._index = np.frombuffer(footer[:index_size], "<i8").tolist()
        doc_records = np.frombuffer(footer[index_size:], _DOCUMENT_DTYPE)
        self.doc_ids = pa.array(
            doc_records["doc_id"].copy(), mask=~doc_records["has_id"]
        )
        self.offsets = lengths_to_offsets(doc_records["length"])

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids from position ``start`` (inclusive) to ``end`` (exclusive)."""
        if not 0 <= start <= end <= self.tokens:
            raise IndexError(f"the file holds the ids 0 to {self.tokens}")
        first_chunk = start // self._chunk_length
        chunks = [
            self._chunk(chunk_index)
            for chunk_index in range(first_chunk, -(-end // self._chunk_length))
        ]
        return np.concatenate([np.zeros(0, TOKEN_ID_DTYPE), *chunks])[
            start - first_chunk * self._chunk_length :
        ][: end - start]

    def scan(
        self, batch_tokens: int = 2**21
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield (doc ids, token ids, token offsets in the file) for whole documents, about ``batch_tokens`` at a time."""
        start_doc = 0
        while start_doc < len(self.doc_ids):
            end_doc = min(
                int(
                    np.searchsorted(
                        self.offsets, self.offsets[start_doc] + batch_tokens
                    )
                ),
                len(self.doc_ids),
            )
            offsets = self.offsets[start_doc : end_doc + 1]
            yield self.doc_ids[start_doc:end_doc], self.read(
                int(offsets[0]), int(offsets[-1])
            ), offsets
            start_doc = end_doc

    def _bytes(self, start: int, size: int) -> bytes:
        self._stream.seek(start)
        return self._stream.read(size)

    def _chunk(self, chunk_index: int) -> np.ndarray:
        token_ids = np.zeros(
            min(self._chunk_length, self.tokens - chunk_index * self._chunk_length),
            TOKEN_ID_DTYPE,
        )
        start, *plane_ends = self._index[
            chunk_index * self._planes : (chunk_index + 1) * self._planes + 1
        ]
        chunk_bytes = np.frombuffer(
            self._bytes(start, plane_ends[-1] - start), np.uint8
        )
        for plane_index, compressed in enumerate(
            np.split(chunk_bytes, [end - start for end in plane_ends[:-1]])
        ):
            plane = np.frombuffer(zstandard.decompress(compressed), np.uint8)
            if self._plane_bits == 1:
                plane = np.unpackbits(plane, count=len(token_ids))
            token_ids |= plane.astype(TOKEN_ID_DTYPE) << (
                plane_index * self._plane_bits
            )
        return token_ids
