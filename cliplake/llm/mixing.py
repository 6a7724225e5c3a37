"""Mix sources to target weights by Pareto order sampling (Rosén, 1997), using only DataFrame operations.

Each source's target is first filled with full copies of all its documents. The remainder is a sample with a fixed word
count: documents are ranked by their random odds divided by their inclusion odds, and the lowest ranks get one extra
copy. Only sizes and ranks are shuffled. One rank cutoff per source is then joined back to the documents.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    floor,
    least,
    lit,
    log1p,
    regexp_count,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from cliplake.llm.frames import unwrap_columns, wrap_columns
from cliplake.llm.texts import WORD_PATTERN
from cliplake.operators.ranking import with_prefix_sum
from cliplake.operators.skew import skew_aware_join
from cliplake.session import materialize
from cliplake.sources.tables import create_local_table

SourceWeights = Mapping[str | None, float] | Sequence[float]
PreferenceFn = Callable[[Column], Column]


def _source_join_key() -> Column:
    """Build a null-safe join key that sorts sources in code point order, with the null source last."""
    return coalesce(concat(lit("0"), col("source").cast("string")), lit("1"))


def _with_weights(sources: DataFrame, weights: SourceWeights) -> DataFrame:
    if isinstance(weights, Mapping):
        weights_df = create_local_table(
            sources.sparkSession, list(weights.items()), "source string, weight double"
        )
        return sources.join(
            weights_df.select(_source_join_key().alias("key"), "weight"), "key", "left"
        ).fillna({"weight": 0.0})
    weight_array = array(*(lit(float(weight)) for weight in weights))
    ranked = with_prefix_sum(sources, [], ["key"], lit(1), "place")
    return ranked.withColumn(
        "weight", weight_array[(col("place") % len(weights)).cast("int")]
    ).drop("place")


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Allocate the budget by weight, capping each source at its limit and redistributing the excess until stable."""
    limit = col("source_size").cast("double") * max_copies
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= limit
        aggregates = (
            F.sum("source_size"),
            F.sum(when(is_capped, limit)),
            F.sum(when(~is_capped, weight)),
        )
        total_words, capped_words, uncapped_weight = (
            value or 0 for value in sources.agg(*aggregates).first()
        )
        next_words_per_weight = (
            (budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn("target", least(limit, weight * words_per_weight))
        words_per_weight = next_words_per_weight


def _pareto_rank() -> Column:
    """Compute a document's Pareto rank: 0 if its inclusion probability is 1, and null if it cannot be sampled."""
    inclusion_prob = least(col("pull") * col("chance_per_pull"), lit(1.0))
    uniform = col("lot")
    return when(
        inclusion_prob > 0,
        uniform / (1 - uniform) * (1 - inclusion_prob) / inclusion_prob,
    )


def _with_rank_cutoffs(plan: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    """Add each source's rank ``cutoff``, chosen so that the sampled word count is closest to the remainder ``rest``."""
    ranked = skew_aware_join(doc_sizes, plan, "key", spread_by=["lot"]).withColumn(
        "rank", _pareto_rank()
    )
    rank_sizes = (
        ranked.filter("rank IS NOT NULL")
        .groupBy("key", "rest", "rank")
        .agg(F.sum("size").alias("size"))
    )
    sampled = with_prefix_sum(
        rank_sizes, ["key"], ["rank"], col("size"), "before"
    ).filter("before + size / 2 <= rest")
    return plan.join(
        sampled.groupBy("key").agg(F.max("rank").alias("cutoff")), "key", "left"
    )


def _with_copy_counts(
    docs: DataFrame,
    weights: SourceWeights,
    budget: float,
    max_copies: int,
    preference: PreferenceFn = log1p,
    seed: int = 0,
) -> DataFrame:
    size = coalesce(
        regexp_count(col("text").cast("string"), lit(WORD_PATTERN)), lit(0)
    ).cast("long")
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2**52
    wrapped = wrap_columns(
        docs,
        key=_source_join_key(),
        size=size,
        lot=uniform,
        pull=preference(size).cast("double"),
    )
    is_eligible = (col("size") > 0) & (col("pull") > 0) & (col("pull") < float("inf"))
    wrapped = wrapped.withColumn("pull", when(is_eligible, col("pull")).otherwise(0.0))
    doc_sizes = materialize(wrapped.drop("row"), "sizes")

    # Sum as decimals: floating-point rounding depends on row order and could change a rank.
    weighted_size = F.sum((col("pull") * col("size")).cast("decimal(38,12)")).cast(
        "double"
    )
    sources = doc_sizes.groupBy("key").agg(
        F.sum("size").alias("source_size"), weighted_size.alias("pulled")
    )
    plan = _with_targets(
        materialize(_with_weights(sources, weights), "sources"), budget, max_copies
    )
    plan = plan.withColumn(
        "certain", coalesce(floor(try_divide("target", "source_size")), lit(0))
    )
    plan = plan.withColumn("rest", col("target") - col("certain") * col("source_size"))
    plan = plan.withColumn(
        "chance_per_pull", coalesce(try_divide("rest", "pulled"), lit(0.0))
    )
    plan = materialize(_with_rank_cutoffs(plan, doc_sizes), "plan")

    extra_copy = when(_pareto_rank() <= col("cutoff"), 1).otherwise(0)
    copies = when(col("size") > 0, col("certain") + extra_copy).otherwise(0).cast("int")
    return skew_aware_join(
        wrapped, plan, "key", spread_by=["lot"], skewed_like=doc_sizes
    ).withColumn("copies", copies)


def plan_source_mix(
    docs: DataFrame,
    weights: SourceWeights,
    budget: float = 1.0,
    max_copies: int = 2,
    *,
    preference: PreferenceFn = log1p,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``size`` in words, its source's ``source_size`` and ``target``, and its number of ``copies``.

    ``weights`` is either a mapping from source to weight, where unlisted sources get 0, or a list that is assigned
    cyclically to the sources in code point order, null last. The total budget is ``budget`` times the corpus word
    count, and each source is capped at ``max_copies`` times its own size. Each source ends up within half a document
    of its target.

    ``preference`` maps the size to a sampling weight, to which the probability of an extra copy is proportional; it
    may also read other columns, such as a quality score. By default, short fragments are sampled less often than full
    documents. A null or non-positive preference means no extra copy. Null, empty and blank texts have size 0 and no
    copies. Rows with the same id and text get the same random value and are sampled together, like one long document.
    The result is deterministic for a given ``seed`` and set of rows, regardless of row order or partitioning. Empty
    input gives an empty result. Existing columns named like the four outputs are overwritten; other columns are kept.
    """
    planned = _with_copy_counts(docs, weights, budget, max_copies, preference, seed)
    return unwrap_columns(planned, "size", "source_size", "target", "copies")


def sample_mixed_rows(
    docs: DataFrame,
    weights: SourceWeights,
    budget: float = 1.0,
    max_copies: int = 2,
    **options,
) -> DataFrame:
    """Return each row, unchanged, once per copy that :func:`plan_source_mix` assigns it for the same arguments."""
    planned = _with_copy_counts(docs, weights, budget, max_copies, **options)
    return unwrap_columns(
        planned.select("row", explode(array_repeat(lit(0), col("copies"))))
    )
