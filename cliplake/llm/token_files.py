"""Read and write a tokenized corpus in the :mod:`cliplake.llm.planes` format, on any file system Spark can write to.

Each task encodes one range partition into segments of about a million tokens. A segment is self-contained, with its
compressed planes, chunk index and documents, and is stored as one binary value in the Parquet table ``segments``.
Spark's writer commits those files, so task retries leave no orphaned output. The ``manifest`` table is written last
and records each range's ``start`` in the corpus. Readers rely on the manifest, so they never see a partial corpus.
"""

import io
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, xxhash64

from cliplake.llm.arrays import to_binary
from cliplake.llm.planes import PlaneReader, PlaneWriter
from cliplake.llm.tasks import Batches, map_batches, sanitize_text
from cliplake.llm.tokens import Encoder
from cliplake.sources.files import Folder
from cliplake.sources.tables import create_local_table

SEGMENTS_SCHEMA = "range long, offset long, n_tokens long, planes binary"
MANIFEST_SCHEMA = "range long, start long, n_tokens long"

# Segments are large and already compressed, so Parquet is only a container, with a few segments per row group.
_PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 2**25,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


def _encode_range(
    batches: Batches, encoder: Broadcast, segment_tokens: int, **layout: int
) -> Batches:
    encoded_slices = (
        (batch["doc_id"][row_slice], ids, offsets)
        for batch in batches
        for row_slice, ids, offsets in encoder.value.encode(batch["text"])
    )
    position = {"range": [TaskContext.get().partitionId()], "offset": [0]}
    for first_slice in encoded_slices:
        writer = PlaneWriter(buffer := io.BytesIO(), encoder.value.largest_id, **layout)
        for encoded_slice in chain([first_slice], encoded_slices):
            writer.add(*encoded_slice)
            if writer.tokens >= segment_tokens:
                break
        writer.finish()
        yield pa.record_batch(
            {**position, "n_tokens": [writer.tokens], "planes": [buffer.getvalue()]}
        )
        position["offset"][0] += writer.tokens


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    *,
    plane_bits: int = 8,
    chunk_length: int = 2**16,
    level: int = 3,
    segment_tokens: int = 2**20,
) -> None:
    """Tokenize every text and write the token ids in ascending ``doc_id`` order to an empty or new folder.

    ``plane_bits`` is 8 for byte planes or 1 for bit planes. A segment is closed at a document boundary once it holds
    ``segment_tokens`` ids, so task memory is proportional to the longest text. A null or empty text is stored as just
    the end id. Rows are not deduplicated: ties on ``doc_id`` are ordered by text hash, and null ids sort last. Empty
    input produces an empty corpus, and other columns are ignored. One row per task is collected to the driver.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if plane_bits not in (1, 8):
        raise ValueError("a plane holds 1 or 8 bits of each id")
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty")
    sort_keys = col("doc_id").asc_nulls_last(), xxhash64("text")
    texts = (
        docs.select(col("doc_id").cast("long"), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    layout = {
        "plane_bits": plane_bits,
        "chunk_length": chunk_length,
        "level": level,
        "segment_tokens": segment_tokens,
    }
    encode = partial(
        _encode_range, encoder=spark.sparkContext.broadcast(encoder), **layout
    )
    segments = map_batches(
        texts.withColumn("text", sanitize_text()), encode, SEGMENTS_SCHEMA
    )
    segments.write.save(f"{folder.path}/segments", "parquet", **_PARQUET_WRITE_OPTIONS)

    range_sizes = sorted(
        _read_segments_table(spark, path).groupBy("range").sum("n_tokens").collect()
    )
    starts = accumulate((size for _, size in range_sizes), initial=0)
    manifest_rows = [
        (range_id, start, size)
        for (range_id, size), start in zip(range_sizes, starts, strict=False)
    ]
    create_local_table(spark, manifest_rows, MANIFEST_SCHEMA).coalesce(1).write.parquet(
        f"{folder.path}/manifest"
    )


def _read_segments_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SEGMENTS_SCHEMA).parquet(f"{path}/segments")


def _decode_segments(batches: Batches) -> Batches:
    for batch in batches:
        for start, planes in zip(
            batch["start"].to_pylist(), batch["planes"], strict=True
        ):
            for doc_ids, ids, offsets in PlaneReader(io.BytesIO(planes.as_py())).scan():
                doc_spans = {
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        **doc_spans,
                        "ids": to_binary(ids, offsets - offsets[0]),
                    }
                )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` in the corpus, ``n_tokens`` and little-endian uint32 ``ids``."""
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    segments = (
        _read_segments_table(spark, path)
        .join(broadcast(manifest), "range")
        .selectExpr("start + offset AS start", "planes")
    )
    return map_batches(
        segments, _decode_segments, "doc_id long, start long, n_tokens long, ids binary"
    )
