"""Run each operator with its production parameters on the ``documents`` or ``embeddings`` table in a folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length

from cliplake.llm import (
    importance,
    language,
    mixing,
    negatives,
    order_minhash,
    packing,
    quality,
    search,
    suffix_tree,
    token_files,
)
from cliplake.llm.embedding_dedup import find_near_duplicate_vectors
from cliplake.llm.frames import text_digest
from cliplake.llm.sharding import assign_shards
from cliplake.llm.tokens import Encoder
from cliplake.session import create_scratch_folder

VOCABULARY_FILE = "byte_bpe_50k.json"
MIX_CONFIG = {"weights": (5, 2, 1), "budget": 1.5, "max_copies": 2}
SEQUENCE_LENGTH = 2048


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def _load_encoder(tokenizer_dir: str | None, end_id: int) -> Encoder:
    return Encoder(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE),
        end_id,
    )


def _is_held_out(num_folds: int) -> Column:
    """Flag documents whose id hashes to fold 2 (zero-based) of ``num_folds``. Null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(2)
        .alias("held_out")
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9, its cluster, and whether deduplication keeps it."""
    return find_near_duplicate_vectors(read_embeddings(spark, folder), 0.9)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size. Identical texts share a shard; null is treated as empty.

    Each record has 16 bytes of overhead. ``grown_shard`` is null because adding a shard requires a full reassignment.
    """
    docs = read_documents(spark, folder).select(
        "doc_id", coalesce("text", lit("")).alias("text")
    )
    size = (octet_length("text").cast("long") + 16).alias("size")
    records = docs.select(
        "doc_id", size, crc32("text").alias("text_crc32"), text_digest().alias("digest")
    )
    assigned = assign_shards(
        records, 40, group=col("digest"), size=col("size"), order=col("doc_id")
    )
    return assigned.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def stored_tokens(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus to token files in scratch space, then read them back and summarize each document."""
    path = create_scratch_folder(spark, "tokens")
    token_files.write_token_files(
        read_documents(spark, folder), path, _load_encoder(tokenizer_dir, end_id=0)
    )
    stored = token_files.read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained only on the corpus and heuristic labelling functions."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return quality.score_quality(docs, quality.fit_quality_model(docs)).drop("text")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document for a source mix 1.5 times the size of the corpus."""
    mix_plan = mixing.plan_source_mix(
        read_documents(spark, folder).select("doc_id", "text", "source"), **MIX_CONFIG
    )
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th vector by inner product, using a quantization scale of 256."""
    vectors = read_embeddings(spark, folder).select(
        "vec_id", search.quantize("embedding", 256).alias("embedding")
    )
    return search.search_top_inner_products(
        vectors.filter("vec_id % 50 = 0"), vectors, 5
    )


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster exact and near-duplicate documents using 5-word shingles and an edit similarity threshold of 0.8."""
    return order_minhash.cluster_near_duplicates(read_documents(spark, folder))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained with one of four folds held out."""
    docs = read_documents(spark, folder)
    model = language.fit_language_model(docs.filter(~_is_held_out(4)))
    predictions = language.identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select("doc_id", _is_held_out(4), "lang_pred", "score")


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree trained with one of seven folds held out."""
    docs = read_documents(spark, folder)
    scored = suffix_tree.fit_and_score(
        docs.filter(~_is_held_out(7)), docs.filter(_is_held_out(7))
    )
    return scored.select(
        "doc_id",
        _is_held_out(7),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences and return each piece with its token ``ids`` and their checksum."""
    pieces = packing.pack(docs, _load_encoder(tokenizer_dir, end_id=1), SEQUENCE_LENGTH)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "row_id",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece after packing into 2048-token sequences."""
    return pack_with_checksums(read_documents(spark, folder), tokenizer_dir).drop("ids")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's unigram importance weight against ``benchmark`` and its rank in the 10% sample."""
    docs = read_documents(spark, folder)
    target = spark.read.parquet(f"{folder}/benchmark.parquet")
    return importance.compute_sample_ranks(
        docs, importance.fit_importance(docs, target)
    )


def training_triples(embeddings: DataFrame) -> DataFrame:
    """Mine 5 positives with 10 hard negatives each for every 100th vector, using a quantization scale of 256."""
    vectors = embeddings.select(
        "vec_id", "label", search.quantize("embedding", 256).alias("embedding")
    )
    return negatives.mine_hard_negatives(vectors.filter("vec_id % 100 = 0"), vectors)
