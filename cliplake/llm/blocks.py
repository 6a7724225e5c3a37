"""Compressed blocks of pre-tokenized text for multi-pass algorithms."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa


def compress_arrays(arrays: Iterable[np.ndarray]) -> list[bytes]:
    """Compress arrays of up to 64 bits per value, byte-shuffling them first because most byte planes are all zeros."""

    def compress_array(values: np.ndarray) -> bytes:
        byte_planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
        return (
            values.dtype.str.encode()
            + len(byte_planes).to_bytes(8)
            + pa.compress(byte_planes, "zstd", asbytes=True)
        )

    return [compress_array(values) for values in arrays]


def decompress_arrays(payloads: Iterable[bytes]) -> Iterator[np.ndarray]:
    for payload in payloads:
        dtype = np.dtype(payload[:3].decode())
        byte_planes = pa.decompress(payload[11:], int.from_bytes(payload[3:11]), "zstd")
        yield np.stack(
            np.frombuffer(byte_planes, np.uint8).reshape(dtype.itemsize, -1), axis=1
        ).ravel().view(dtype)


class TokenBlock(NamedTuple):
    """A dictionary-encoded block of tokenized texts.

    ``words`` is the sorted vocabulary, ``cells`` holds the distinct (word, broadcast tree state) pairs, and ``uses``
    holds the count of each pair. ``offsets`` marks the text boundaries. For each token, ``pairs`` holds its index
    into ``cells`` and ``turns`` holds the pass in which it is shuffled.
    """

    words: np.ndarray
    cells: np.ndarray
    uses: np.ndarray
    offsets: np.ndarray
    pairs: np.ndarray
    turns: np.ndarray

    def columns(self) -> dict[str, list]:
        """Serialize the block as one row. Counting needs only ``inventory``, which is far smaller than ``tokens``."""
        return {
            "inventory": [compress_arrays(self[:3])],
            "tokens": [compress_arrays(self[3:])],
        }


def deserialize_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TokenBlock]]:
    """Yield each row as a single-row batch, together with its deserialized block."""
    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        yield row, TokenBlock(
            *decompress_arrays(row["inventory"][0].as_py() + row["tokens"][0].as_py())
        )
