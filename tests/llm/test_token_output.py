"""Test that token files and packed sequences round-trip the tokenizer's ids exactly."""

import io
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cliplake.llm.packing import SequencePacker, Piece, pack, sequences
from cliplake.llm.planes import PlaneReader, PlaneWriter
from cliplake.llm.token_files import read_token_files, write_token_files
from cliplake.llm.tokens import TOKEN_ID_DTYPE, Encoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    vocabulary_file,
)
from tests.support import collect_records, values

ROWS = [
    (doc_id, generate_text(doc_id, random.Random(doc_id).randrange(200), "south"))
    for doc_id in range(300)
] + EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def expected():
    """Return the expected count of each (document id, token id bytes) pair."""
    tokenizer = Tokenizer.from_file(vocabulary_file())
    token_ids = (
        [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 1]
        for row in ROWS
    )
    return Counter(
        (row[0], np.array(ids, TOKEN_ID_DTYPE).tobytes())
        for row, ids in zip(ROWS, token_ids, strict=True)
    )


def encode_bit_plane_file(ids, largest_id, plane_bits):
    stream = io.BytesIO()
    writer = PlaneWriter(
        stream, largest_id, chunk_length=50, plane_bits=plane_bits, level=3
    )
    for batch in np.array_split(ids, 3):
        writer.add(pa.array([1], pa.int64()), batch, np.array([0, len(batch)]))
    writer.finish()
    return stream.getvalue()


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize(
    ("count", "largest_id"), [(333, 50_256), (100, 2**32 - 1), (0, 0)]
)
def test_range_reads_return_written_ids(plane_bits, count, largest_id):
    ids = (
        np.random.default_rng(0)
        .integers(largest_id + 1, size=count)
        .astype(TOKEN_ID_DTYPE)
    )
    reader = PlaneReader(io.BytesIO(encode_bit_plane_file(ids, largest_id, plane_bits)))
    for start in range(0, count + 1, 25):
        for end in (start, min(start + 60, count), count):
            assert reader.read(start, end).tolist() == ids[start:end].tolist()


def test_detects_truncated_and_corrupt_files():
    content = bytearray(
        encode_bit_plane_file(np.arange(40, dtype=TOKEN_ID_DTYPE), 255, 8)
    )
    with pytest.raises(ValueError, match="complete"):
        PlaneReader(io.BytesIO(content[:-1]))
    # Flip one bit in the first plane to simulate corruption.
    content[20] ^= 1
    with pytest.raises(zstandard.ZstdError):
        PlaneReader(io.BytesIO(content)).read(0, 40)


def test_token_files_store_all_rows_sorted_by_doc_id(spark, tmp_path, expected):
    path = str(tmp_path / "odd name+50%")
    encoder = Encoder(vocabulary_file(), 1)
    write_token_files(make_documents(spark, ROWS), path, encoder, chunk_length=1000)
    records = collect_records(read_token_files(spark, path).orderBy("start"))
    assert Counter((row["doc_id"], row["ids"]) for row in records) == expected
    assert [row["doc_id"] for row in records] == [
        *sorted(row[0] for row in ROWS if row[0] is not None),
        None,
    ]
    assert [row["start"] for row in records] == [
        0,
        *accumulate(len(row["ids"]) // 4 for row in records[:-1]),
    ]
    with pytest.raises(FileExistsError):
        write_token_files(make_documents(spark, ROWS), path, encoder)


def test_task_rolls_over_to_new_segment_when_full(spark, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", "1")
    docs_df = spark.range(10_000).selectExpr("id AS doc_id", "'a' AS text")
    write_token_files(
        docs_df,
        str(tmp_path),
        Encoder(vocabulary_file(), 1),
        plane_bits=1,
        segment_tokens=100,
    )
    segments = pq.read_table(tmp_path / "segments")["planes"].to_pylist()
    assert [len(PlaneReader(io.BytesIO(planes)).doc_ids) for planes in segments] == [
        4096,
        4096,
        1808,
    ]
    assert (
        read_token_files(spark, str(tmp_path))
        .filter("start = 2 * doc_id AND n_tokens = 2")
        .count()
        == 10_000
    )


def test_token_files_support_hadoop_file_systems(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.tokens.link./corpus", tmp_path.as_uri()
    )
    write_token_files(
        make_documents(spark, [(1, "a b")]),
        "viewfs://tokens/corpus/ids",
        Encoder(vocabulary_file(), 1),
    )
    assert values(
        read_token_files(spark, "viewfs://tokens/corpus/ids"), "doc_id", "n_tokens"
    ) == [(1, 3)]


def make_pieces(lengths):
    return [
        Piece(doc_id, doc_id, length, 0, np.arange(length))
        for doc_id, length in enumerate(lengths)
    ]


def get_piece_lengths(windows):
    return [[len(piece.ids) for piece in window] for window in windows]


def test_best_fit_emits_fullest_window_when_none_fits():
    packer = SequencePacker(capacity=10, open_windows=2, max_padding=1)
    assert get_piece_lengths(packer.pack(make_pieces([5, 7, 2, 6, 8, 23]))) == [
        [7, 2],
        [6, 4],
        [10],
        [10],
    ]
    assert get_piece_lengths(packer.leftovers()) == [[5, 4], [3]]


@given(st.lists(st.integers(1, 50), max_size=60), st.integers(1, 6), st.integers(0, 4))
@settings(deadline=None)
def test_packing_preserves_tokens_with_at_most_one_underfilled_window(
    lengths, open_windows, max_padding
):
    packer = SequencePacker(20, open_windows, max_padding)
    windows = [*packer.pack(make_pieces(lengths)), *packer.drain()]
    packed = sorted(
        (piece.doc_id, position)
        for window in windows
        for piece in window
        for position in piece.ids
    )
    assert packed == [
        (doc_id, position)
        for doc_id, length in enumerate(lengths)
        for position in range(length)
    ]
    assert all(piece.start == piece.ids[0] for window in windows for piece in window)
    sizes = [sum(window) for window in get_piece_lengths(windows)]
    assert all(20 - max_padding <= size for size in sizes[:-1]) and all(
        size <= 20 for size in sizes
    )


@given(st.lists(st.integers(1, 19), max_size=60), st.integers(1, 6))
@settings(deadline=None)
def test_packer_without_splitting_matches_bounded_space_best_fit(lengths, open_windows):
    emitted, windows = [], []
    for length in lengths:
        candidates = [window for window in windows if sum(window) + length <= 20]
        if not candidates and len(windows) == open_windows:
            emitted.append(windows.pop(windows.index(max(windows, key=sum))))
        if not candidates:
            windows.append([])
        best_window = max(candidates, key=sum, default=windows[-1])
        best_window.append(length)
        if sum(best_window) == 20:
            emitted.append(windows.pop(windows.index(best_window)))
    packer = SequencePacker(20, open_windows, max_padding=20)
    assert get_piece_lengths(packer.pack(make_pieces(lengths))) == emitted
    assert sorted(get_piece_lengths(packer.leftovers())) == sorted(windows)


def test_packed_pieces_reconstruct_documents_and_sequences(spark, expected):
    pieces_df = pack(
        make_documents(spark, ROWS),
        Encoder(vocabulary_file(), 1),
        512,
        open_windows=8,
        max_padding=4,
    )
    documents = defaultdict(bytes)
    windows = defaultdict(bytes)
    for piece in collect_records(pieces_df.orderBy("start")):
        key = piece["doc_id"], piece["row_id"], piece["doc_tokens"]
        assert (
            4 * piece["start"] == len(documents[key])
            and 4 * piece["length"] == len(piece["ids"]) > 0
        )
        documents[key] += piece["ids"]
    assert (
        Counter(
            (key[0], ids) for key, ids in documents.items() if len(ids) == 4 * key[2]
        )
        == expected
    )

    for piece in collect_records(pieces_df.orderBy("offset")):
        assert 4 * piece["offset"] == len(windows[piece["sequence_id"]])
        windows[piece["sequence_id"]] += piece["ids"]
    assert sum(len(ids) < 4 * 508 for ids in windows.values()) <= 1
    padded = {
        sequence_id: ids.ljust(4 * 512, b"\0") for sequence_id, ids in windows.items()
    }
    assert dict(values(sequences(pieces_df, 512), "sequence_id", "ids")) == padded


def test_power_of_two_length_sequence_is_not_padded(spark):
    pieces_df = pack(
        make_documents(spark, [(1, "a b"), (2, None)]),
        Encoder(vocabulary_file(), 1),
        16,
    )
    assert [
        (row.boundaries, len(row.ids)) for row in sequences(pieces_df, 16).collect()
    ] == [([0, 3], 16)]


def test_empty_input(spark, tmp_path):
    write_token_files(
        make_documents(spark, []), str(tmp_path), Encoder(vocabulary_file(), 1)
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    assert pack(make_documents(spark, []), Encoder(vocabulary_file(), 1)).isEmpty()
