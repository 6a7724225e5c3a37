"""Convert raw documents into packed training sequences.

Run with ``spark-submit corpus_pipeline.py TABLES OUTPUT``. Each stage fits any model it needs on its input documents
and processes each text in full. Its output is written as Parquet, and its scratch files are deleted before the next
stage starts. With ``--stages FOLDER`` the stage outputs persist after the application exits, so an interrupted run
resumes from the last completed stage.
"""

import argparse
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from cliplake.llm import language, mixing, order_minhash, packing, quality, queries
from cliplake.session import build_session, create_scratch_folder, scratch_scope
from cliplake.sources.files import Folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not clearly in one of the corpus languages: other languages, gibberish and ties.

    Null and empty texts contain no letters and are dropped. A null ``lang`` only excludes the row from training.
    Duplicate rows and all columns are preserved, and empty input yields empty output.
    """
    return language.filter_by_language(docs, language.fit_language_model(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the weakly supervised scorer classifies as low quality. Undecided documents are kept.

    Null, empty and blank texts are dropped. Duplicate rows and all columns are preserved, and empty input yields
    empty output.
    """
    return quality.filter_by_quality(docs, quality.fit_quality_model(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each cluster of exact and near duplicates, and one copy of each duplicate row.

    Empty texts are duplicates of each other, while null texts never match. All columns are preserved, and empty input
    yields empty output.
    """
    return order_minhash.drop_near_duplicates(docs)


def resample_by_source_weight(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample documents so each source reaches its target share. Upsampled documents keep their IDs.

    Null is treated as a separate source, and texts without words are dropped. Duplicate rows are sampled together.
    All columns are preserved, and empty input yields empty output.
    """
    return mixing.sample_mixed_rows(docs, **queries.MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and its position in a sequence.

    A long text spans several sequences, and a null or empty text yields only the EOS token. Duplicate rows are packed
    separately. Other columns are dropped, and empty input yields empty output.
    """
    return queries.pack_with_checksums(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_dedup", deduplicate_documents),
    ("mixing", resample_by_source_weight),
    ("packing", pack_sequences),
]


def _write_stage(stage: Stage, docs: DataFrame, sf_dir: str, path: str) -> DataFrame:
    spark = docs.sparkSession
    with scratch_scope(spark):
        stage(spark, docs, sf_dir).write.parquet(path)
    return spark.read.parquet(path)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, and return the output of the final stage."""
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = _write_stage(
            stage, docs, sf_dir, f"{create_scratch_folder(spark, name)}/rows"
        )
    return docs


def _fingerprint(docs: DataFrame) -> int | None:
    """Return a hash of the input file metadata that changes when a non-empty file is added, removed or rewritten."""
    files_df = docs.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).distinct()
    return files_df.agg(bit_xor(xxhash64(*files_df.columns))).first()[0]


def resume(spark: SparkSession, sf_dir: str, stages_dir: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage's output in ``stages_dir`` and skip completed stages.

    A stage is complete once its ``finished/<name>.json`` marker exists, which records its output folder and row count.
    Every attempt writes to a new folder, so nothing is overwritten. Checkpoints built from different input files raise
    ``ValueError``.
    """
    docs = queries.read_documents(spark, sf_dir)
    folder = Folder(spark, stages_dir)
    fingerprint = _fingerprint(docs)
    for name, stage in STAGES:
        if not folder.has(f"finished/{name}.json"):
            attempt_dir = f"{name}-{uuid.uuid4().hex}"
            row_count = _write_stage(
                stage, docs, sf_dir, f"{folder.path}/{attempt_dir}"
            ).count()
            folder.write_json(
                f"finished/{name}.json",
                {"input": fingerprint, "folder": attempt_dir, "rows": row_count},
            )
        marker = folder.read_json(f"finished/{name}.json")
        if marker["input"] != fingerprint:
            raise ValueError(
                f"{folder.path} holds stages of other documents than those in {sf_dir}"
            )
        docs = spark.read.parquet(f"{folder.path}/{marker['folder']}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    parser.add_argument(
        "--stages",
        help="a folder that keeps each stage's result, so that a rerun can go on from it",
    )
    parser.add_argument(
        "--sequences",
        action="store_true",
        help="write whole padded sequences instead of pieces",
    )
    options = parser.parse_args()
    session = build_session()
    pieces = (
        resume(session, options.tables, options.stages)
        if options.stages
        else run(session, options.tables)
    )
    result = (
        packing.sequences(pieces, queries.SEQUENCE_LENGTH)
        if options.sequences
        else pieces
    )
    result.write.parquet(options.output)
