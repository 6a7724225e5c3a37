"""Small test corpora. All words, texts and low-quality samples are synthetic."""

import os
import random
import re
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

# Names that collide with the operators' intermediate and output columns.
COLLIDING_COLUMNS = "row key id size score kept label digest group order rank lot copies shard slot block ids _salt a.b".split()

SYLLABLES = {
    "north": "the and ing wh ough ck sh ly ther ness".split(),
    "south": "ción que ña llo ez ado mente rra bo ía".split(),
    "east": "жи ст ова ник пре ть ше го ля ый".split(),
}


def generate_text(seed: int, words: int = 120, language: str = "north") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    generated_words = (
        "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3, 4])))
        for _ in range(words)
    )
    return " ".join(
        word + "." * (index % 11 == 10) for index, word in enumerate(generated_words)
    )


LONG_TEXT = generate_text(0, 200_000)

# Covers nulls in every column, empty and very long texts, a duplicate row, and one ID with two different texts.
EDGE_CASE_ROWS = [
    (9000, None, "north", "a"),
    (9001, "", None, None),
    (9002, " \t\r\n\x0b\x0c", "north", "a"),
    (9003, LONG_TEXT, "north", "b"),
    (9004, generate_text(9004), "north", None),
    (9004, generate_text(9004), "north", None),
    (9005, generate_text(9005), None, "b"),
    (9005, "12 345 ... !!!", "south", "b"),
    (None, generate_text(9006), "north", "a"),
    (-7, "É x 😀 \x00 <|endoftext|>", "south", "é"),
]


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in COLLIDING_COLUMNS))


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from ``(doc_id, text[, lang[, source]])`` rows, plus the colliding columns."""
    records = (
        dict(zip(("doc_id", "text", "lang", "source"), row, strict=False))
        for row in rows
    )
    df = table(spark, "doc_id long, text string, lang string, source string", *records)
    return with_colliding_columns(df.repartition(3, "doc_id"))


def make_embeddings(
    spark: SparkSession, rows: Iterable[tuple], element_type: str = "double"
) -> DataFrame:
    records = ({"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows)
    return with_colliding_columns(
        table(spark, f"vec_id long, embedding array<{element_type}>", *records)
    )


def run_corpus_sql(sql: str, folder: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def vocabulary_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def connected_component_ids(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}
