"""Summarize weekly and monthly reports with a language model.

A model has a limited context window, and a prolific creator's report is too large for one task. Reports are therefore
summarized hierarchically: first bounded bundles of consecutive passages, then bundles of their summaries, until one
text remains. Every passage is read in full and in order, and a report's bundles are distributed across the cluster.
"""

import textwrap
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    lit,
    pandas_udf,
    sort_array,
    struct,
    when,
)

from cliplake.functions.numbers import integer_divide
from cliplake.operators.digests import REPORT_KEYS
from cliplake.operators.ranking import with_prefix_sum
from cliplake.operators.skew import skew_aware_join
from cliplake.session import materialize

# Texts shorter than this are returned unchanged.
MIN_LENGTH = 50
PASSAGES_PER_BUNDLE = 64

SummarizeFn = Callable[[list[str]], list[str]]


@dataclass(frozen=True)
class Summarizer:
    """``load`` runs once per task and returns a function that summarizes texts of up to ``window`` characters."""

    name: str
    load: Callable[[], SummarizeFn]
    window: int = 1500


def create_pretrained_summarizer(
    model_path: str, max_tokens: int = 140, min_tokens: int = 20, batch_size: int = 8
) -> Summarizer:
    """Create a summarizer from a sequence-to-sequence model. Executors need ``transformers`` and access to the path."""

    def load() -> SummarizeFn:
        try:
            from transformers import AutoModelForSeq2SeqLM, AutoTokenizer
        except ImportError as error:
            raise ImportError(
                "pretrained summaries need the 'summaries' extra on every executor"
            ) from error
        tokenizer = AutoTokenizer.from_pretrained(model_path)
        model = AutoModelForSeq2SeqLM.from_pretrained(model_path)

        def summarize(texts: list[str]) -> list[str]:
            summaries = []
            for start in range(0, len(texts), batch_size):
                batch = tokenizer(
                    texts[start : start + batch_size], padding=True, return_tensors="pt"
                )
                generated = model.generate(
                    **batch, max_length=max_tokens, min_length=min_tokens, num_beams=4
                )
                summaries += tokenizer.batch_decode(generated, skip_special_tokens=True)
            return summaries

        return summarize

    return Summarizer(model_path, load)


def summarize_text(text_col: Column, summarizer: Summarizer) -> Column:
    """Summarize each text in full. A text that exceeds the window is summarized in chunks until it fits."""
    load, window = summarizer.load, summarizer.window

    @pandas_udf("string")
    def summarize_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load()

        def summarize(texts: list[str]) -> list[str]:
            summaries = iter(model([text for text in texts if len(text) >= MIN_LENGTH]))
            return [
                next(summaries) if len(text) >= MIN_LENGTH else text for text in texts
            ]

        def shrink_to_window(long_text: str) -> str:
            while len(long_text) > window:
                condensed = " ".join(summarize(textwrap.wrap(long_text, window)))
                if len(condensed) >= len(long_text):
                    raise ValueError("the summariser does not shorten its input")
                long_text = condensed
            return long_text

        for texts in batches:
            yield pd.Series(
                summarize([shrink_to_window(text) for text in texts]), dtype=object
            )

    return summarize_batches(text_col)


def summarize_reports(
    passages: DataFrame, summarizer: Summarizer, bundle_size: int = PASSAGES_PER_BUNDLE
) -> DataFrame:
    """Summarize report passages per creator and period, returning ``video_count``, ``summary`` and ``summarizer``."""
    if bundle_size < 2:
        raise ValueError("a bundle must hold at least two passages")
    passages = with_prefix_sum(passages, REPORT_KEYS, ["place"], lit(1), "number")
    video_counts = passages.groupBy(*REPORT_KEYS).agg(count("*").alias("video_count"))
    num_bundles = col("bundles")
    is_final_level = col("bundles") == 1
    current_level = (
        skew_aware_join(passages, video_counts, REPORT_KEYS, spread_by=["place"])
        .withColumn("bundles", ceil(col("video_count") / bundle_size))
        .withColumn("bundle", integer_divide(col("number"), lit(bundle_size)))
    )
    final_summaries = []
    while True:
        body = array_join(
            sort_array(collect_list(struct("place", "passage")))["passage"], " "
        )
        texts = current_level.groupBy(
            *REPORT_KEYS, "header", "video_count", "bundles", "bundle"
        ).agg(
            F.min("place").alias("place"),
            concat_ws(" ", when(is_final_level, col("header")), body).alias("passage"),
        )
        # Model calls are expensive, so materialize each level to avoid recomputing it.
        summaries = materialize(
            texts.withColumn("passage", summarize_text(col("passage"), summarizer)),
            "summaries",
        )
        final_summaries.append(summaries.where(is_final_level))
        current_level = summaries.where(~is_final_level).withColumns(
            {
                "bundles": ceil(num_bundles / bundle_size),
                "bundle": integer_divide(col("bundle"), lit(bundle_size)),
            }
        )
        if current_level.isEmpty():
            return reduce(DataFrame.union, final_summaries).select(
                *REPORT_KEYS,
                "video_count",
                col("passage").alias("summary"),
                lit(summarizer.name).alias("summarizer")
            )
