"""Pack documents into training sequences using bounded-space best-fit bin packing (Csirik and Johnson, 1991).

Each task streams its documents into a fixed number of open windows (partially filled sequences), so neither texts nor
token ids are shuffled. Only the windows still open at the end of a task are shuffled, to be merged across tasks in a
second, much smaller stage.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
)

from cliplake.llm.arrays import from_binary, lengths_to_offsets, to_binary
from cliplake.llm.tasks import Batches, map_batches, sanitize_text
from cliplake.llm.tokens import TOKEN_ID_DTYPE, Encoder
from cliplake.session import materialize

PIECES_SCHEMA = "doc_id long, row_id long, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"
LEFTOVER_TOKENS_PER_TASK = 2**21
_TOKENS_PER_BATCH = 2**20


class Piece(NamedTuple):
    doc_id: int | None
    row_id: int
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


PackedSequence = list[Piece]


class SequencePacker:
    """Best-fit packer that holds at most ``open_windows`` unfinished sequences, sorted by free space, then by age."""

    def __init__(self, capacity: int, open_windows: int, max_padding: int) -> None:
        self.capacity = capacity
        self._open_windows = open_windows
        self._max_padding = max_padding
        self._open: list[tuple[int, int, PackedSequence]] = []
        self._ages = count()

    def pack(self, pieces: Iterable[Piece]) -> Iterator[PackedSequence]:
        """Add each piece to the window where it leaves the least free space, and yield windows as they are closed."""
        for piece in pieces:
            while len(piece.ids) >= self.capacity:
                full_piece, piece = piece.cut(self.capacity)
                yield [full_piece]
            if (
                len(self._open) == self._open_windows
                and len(piece.ids) > self._open[-1][0]
            ):
                free_space, _, fullest = self._open.pop(0)
                if free_space > self._max_padding:
                    head, piece = piece.cut(free_space)
                    fullest.append(head)
                yield fullest
            if len(piece.ids):
                best_index = bisect_left(self._open, (len(piece.ids),))
                best_fit = (
                    self._open.pop(best_index)
                    if best_index < len(self._open)
                    else (self.capacity, next(self._ages), [])
                )
                yield from self._extend(*best_fit, piece)

    def leftovers(self) -> list[PackedSequence]:
        """Remove and return the open windows without filling them."""
        windows, self._open = [window for _, _, window in self._open], []
        return windows

    def drain(self) -> Iterator[PackedSequence]:
        """Flush the open windows, filling the fullest from the emptiest. Only the last may exceed ``max_padding``."""
        while len(self._open) > 1:
            free_space, age, fullest = self._open.pop(0)
            if free_space <= self._max_padding:
                yield fullest
                continue
            emptiest_free_space, emptiest_age, emptiest = self._open.pop()
            head, tail = emptiest.pop().cut(free_space)
            if len(tail.ids):
                emptiest.append(tail)
            if emptiest:
                self._open.append(
                    (emptiest_free_space + len(head.ids), emptiest_age, emptiest)
                )
            yield from self._extend(free_space, age, fullest, head)
        yield from self.leftovers()

    def _extend(
        self, free_space: int, age: int, window: PackedSequence, piece: Piece
    ) -> Iterator[PackedSequence]:
        # Copy the slice so that an open window does not keep the whole batch's token ids in memory.
        window.append(piece._replace(ids=piece.ids.copy()))
        if free_space == len(piece.ids):
            yield window
        else:
            insort(self._open, (free_space - len(piece.ids), age, window))


def _generate_unique_ids(stage: int) -> Iterator[int]:
    """Generate ids that are unique across all tasks of both packing stages."""
    return count((2 * TaskContext.get().partitionId() + stage) << 32)


def _sequences_to_batches(
    windows: Iterator[PackedSequence], sequence_ids: Iterator[int] | None, capacity: int
) -> Batches:
    while window_batch := list(
        islice(windows, math.ceil(_TOKENS_PER_BATCH / capacity))
    ):
        piece_counts = np.array([len(window) for window in window_batch])
        *metadata_columns, token_ids = zip(
            *chain.from_iterable(window_batch), strict=True
        )
        offsets = lengths_to_offsets(
            np.array([len(piece_tokens) for piece_tokens in token_ids])
        )
        offsets_in_sequence = offsets[:-1] - np.repeat(
            offsets[lengths_to_offsets(piece_counts)[:-1]], piece_counts
        )
        piece_sequence_ids = (
            [None] * len(token_ids)
            if sequence_ids is None
            else np.repeat(list(islice(sequence_ids, len(window_batch))), piece_counts)
        )
        long_columns = [
            pa.array(column, pa.int64())
            for column in (
                *metadata_columns,
                np.diff(offsets),
                piece_sequence_ids,
                offsets_in_sequence,
            )
        ]
        column_names = [field.split()[0] for field in PIECES_SCHEMA.split(", ")]
        yield pa.record_batch(
            [*long_columns, to_binary(np.concatenate(token_ids), offsets)],
            names=column_names,
        )


def _documents(batches: Batches, encoder: Encoder) -> Iterator[Piece]:
    row_ids = _generate_unique_ids(0)
    for batch in batches:
        for row_slice, token_ids, offsets in encoder.encode(batch["text"]):
            for doc_id, doc_token_ids in zip(
                batch["doc_id"][row_slice].to_pylist(),
                np.split(token_ids, offsets[1:-1]),
                strict=True,
            ):
                yield Piece(doc_id, next(row_ids), len(doc_token_ids), 0, doc_token_ids)


def _deserialize_pieces(batches: Batches) -> Iterator[Piece]:
    for batch in batches:
        token_ids, offsets = from_binary(batch["ids"], TOKEN_ID_DTYPE)
        yield from map(
            Piece,
            *(batch[name].to_pylist() for name in Piece._fields[:-1]),
            np.split(token_ids, offsets[1:-1]),
        )


def _pack_texts(batches: Batches, encoder: Broadcast, **shape: int) -> Batches:
    packer = SequencePacker(**shape)
    yield from _sequences_to_batches(
        packer.pack(_documents(batches, encoder.value)),
        _generate_unique_ids(0),
        packer.capacity,
    )
    yield from _sequences_to_batches(iter(packer.leftovers()), None, packer.capacity)


def _merge_leftovers(batches: Batches, **shape: int) -> Batches:
    packer = SequencePacker(**shape)
    return _sequences_to_batches(
        chain(packer.pack(_deserialize_pieces(batches)), packer.drain()),
        _generate_unique_ids(1),
        packer.capacity,
    )


def pack(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = 2048,
    *,
    open_windows: int = 64,
    max_padding: int = 16,
) -> DataFrame:
    """Tokenize documents, pack them into sequences of at most ``capacity`` tokens, and return one row per piece.

    Each piece has its ``doc_id``, the document's token count (``doc_tokens``), its ``start`` in the document, its
    ``length``, its ``sequence_id``, its ``offset`` in that sequence, and its token ``ids`` as little-endian uint32.
    Every token belongs to exactly one piece.

    A long document fills whole sequences, and the remainder is packed like a short document. When a piece fits no open
    window, the fullest window is emitted; the piece is split to fill it only if it would otherwise need more than
    ``max_padding`` padding tokens. No sequence exceeds that limit, except the last one of each merge task (one task
    per ``LEFTOVER_TOKENS_PER_TASK`` leftover tokens).

    A null or empty text encodes to just the end-of-text token. Ties between windows go to the oldest. Each row is
    packed as a separate document even if its ``doc_id`` is null or duplicated; ``row_id`` distinguishes the pieces of
    such rows. Empty input returns no pieces, and other columns are ignored. Task memory is proportional to the longest
    text.
    """
    if capacity < 1 or open_windows < 1:
        raise ValueError("capacity and open_windows must be positive")
    shape = {
        "capacity": capacity,
        "open_windows": open_windows,
        "max_padding": max_padding,
    }
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    pack_partition = partial(
        _pack_texts, encoder=docs.sparkSession.sparkContext.broadcast(encoder), **shape
    )
    pieces = materialize(map_batches(texts, pack_partition, PIECES_SCHEMA), "pieces")

    leftovers = pieces.filter("sequence_id IS NULL")
    num_partitions = math.ceil(
        (leftovers.agg(F.sum("length")).first()[0] or 1) / LEFTOVER_TOKENS_PER_TASK
    )
    sorted_leftovers = leftovers.repartition(
        num_partitions, "row_id"
    ).sortWithinPartitions(desc("length"), "row_id")
    merged = map_batches(
        sorted_leftovers, partial(_merge_leftovers, **shape), PIECES_SCHEMA
    )
    return pieces.filter("sequence_id IS NOT NULL").unionByName(
        materialize(merged, "merged")
    )


def sequences(pieces: DataFrame, capacity: int = 2048, pad_id: int = 0) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, piece start offsets (``boundaries``) and padded ``ids``.

    Sequences are padded to ``capacity``, except those whose length is a power of two.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("parts"),
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - col("n_tokens"))
        .cast("int")
    )
    padding = unhex(
        repeat(lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()), pad_length)
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    return grouped.select(
        "sequence_id",
        "n_tokens",
        col("parts.offset").alias("boundaries"),
        concat(token_ids, padding).alias("ids"),
    )
