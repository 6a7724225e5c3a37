"""TF-IDF features over unigrams and bigrams."""

from pyspark.ml import Transformer
from pyspark.ml.feature import IDF, CountVectorizerModel, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    desc,
    explode_outer,
    get,
    lower,
    size,
    transform,
)

from cliplake.functions.text import words


def with_terms(df: DataFrame, text_col: str) -> DataFrame:
    """Add a ``terms`` column with the lowercased unigrams and bigrams of the full text."""
    next_words = F.slice("terms", 2, size("terms"))
    bigrams = transform(
        next_words, lambda word, index: concat_ws(" ", get("terms", index), word)
    )
    return df.withColumn("terms", words(lower(text_col))).withColumn(
        "terms", concat("terms", bigrams)
    )


def fit_tf_idf(df: DataFrame, vocabulary_size: int) -> list[Transformer]:
    """Fit the stages that convert ``terms`` to an L2-normalized ``tf_idf`` vector over the most frequent terms.

    Frequency ties are broken lexicographically, so the vocabulary does not depend on the partitioning.
    """
    # With a plain explode, Spark would first filter out empty arrays, tokenizing the text a second time to do so.
    term_counts = (
        df.select(explode_outer("terms").alias("term")).dropna().groupBy("term").count()
    )
    vocabulary = [
        row.term
        for row in term_counts.orderBy(desc("count"), "term").take(vocabulary_size)
    ]
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary or [""], inputCol="terms", outputCol="term_counts"
    )
    idf_model = IDF(inputCol="term_counts", outputCol="term_weights").fit(
        vectorizer.transform(df)
    )
    return [
        vectorizer,
        idf_model,
        Normalizer(inputCol="term_weights", outputCol="tf_idf"),
    ]
