"""Tests for sharding against a sequential min-heap reference, and source mixing against hand-computed targets."""

import heapq
import math
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, length, md5

from cliplake.llm.mixing import plan_source_mix, sample_mixed_rows
from cliplake.llm.sharding import assign_shards, allocate_largest_first, write_shards
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    split_words,
)
from tests.support import collect_records, values


def reference_shard_loads(sizes, shards):
    heap = [(0, shard) for shard in range(shards)]
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(heap, (heap[0][0] + size, heap[0][1]))
    return +Counter({shard: load for load, shard in heap})


@given(
    st.dictionaries(st.integers(0, 60) | st.just(5000), st.integers(1, 90)),
    st.integers(1, 9),
)
@settings(deadline=None, max_examples=300)
def test_batched_allocation_matches_sequential_allocation(histogram, shards):
    loads = Counter()
    for size, shard_counts in allocate_largest_first(histogram.items(), shards):
        assert shard_counts.total() == histogram[size]
        loads += Counter({shard: size * count for shard, count in shard_counts.items()})
    assert loads == reference_shard_loads(Counter(histogram).elements(), shards)


def assign_shards_by_text(docs, shards):
    return assign_shards(
        docs, shards, group=md5("text"), size=length("text"), order=col("doc_id")
    )


def test_shards_colocate_groups_and_match_reference_loads(
    spark, no_broadcast, tmp_path
):
    rows = [
        (
            doc_id,
            "copied" if doc_id % 3 == 0 else generate_text(doc_id % 400, doc_id % 9),
        )
        for doc_id in range(900)
    ] + EDGE_CASE_ROWS
    write_shards(
        assign_shards_by_text(make_documents(spark, rows), 5), str(tmp_path / "shards")
    )
    sharded_rows = collect_records(
        spark.read.parquet(str(tmp_path / "shards")).orderBy("shard", "slot")
    )

    assert Counter(
        (row["doc_id"], row["text"], row["size"]) for row in sharded_rows
    ) == Counter((*row[:2], "mine") for row in rows)
    group_sizes = Counter()
    loads = Counter()
    ids_by_shard = defaultdict(list)
    for row in sharded_rows:
        group_sizes[row["text"], row["shard"]] += len(row["text"] or "")
        loads[row["shard"]] += len(row["text"] or "")
        assert row["slot"] == len(ids_by_shard[row["shard"]])
        ids_by_shard[row["shard"]].append(
            -99 if row["doc_id"] is None else row["doc_id"]
        )
    assert len(group_sizes) == len(
        {row[1] for row in rows}
    ) and loads == reference_shard_loads(group_sizes.values(), 5)
    assert all(doc_ids == sorted(doc_ids) for doc_ids in ids_by_shard.values())


def make_source_rows(source, num_words, num_rows, first_id):
    return [(first_id + i, "w " * num_words, None, source) for i in range(num_rows)]


def sampled_totals_by_source(mix_plan):
    totals = mix_plan.groupBy("source", "source_size", "target").agg(
        expr("sum(size * copies) AS taken")
    )
    return values(totals, *totals.columns)


def test_targets_use_cyclic_weights_and_redistribute_excess(spark, no_broadcast):
    # Sources Z, a, é and null get weights 5, 2, 1 and 5 over a 15,000-word budget. The null source hits its cap
    # immediately, Z only after the excess is redistributed, and the remaining 8,400 words are split 2:1.
    rows = (
        make_source_rows("Z", 10, 300, 0)
        + make_source_rows("a", 10, 300, 1000)
        + make_source_rows("é", 10, 370, 2000)
        + make_source_rows(None, 10, 30, 3000)
    )
    assert sampled_totals_by_source(
        plan_source_mix(make_documents(spark, rows), (5, 2, 1), 1.5)
    ) == [
        (None, 300, 600, 600),
        ("Z", 3000, 6000, 6000),
        ("a", 3000, 5600, 5600),
        ("é", 3700, 2800, 2800),
    ]


def test_sample_has_fixed_size_and_weighted_inclusion_probabilities(spark, capsys):
    docs = make_documents(
        spark,
        make_source_rows("a", 1, 6000, 0) + make_source_rows("unnamed", 1, 2000, 6000),
    )
    mix_plan = plan_source_mix(
        docs, {"a": 1}, 0.3, preference=lambda _: col("doc_id") % 3 + 1
    )
    sample_counts = Counter(
        doc_id % 3 for doc_id in values(mix_plan.where("copies = 1"), "doc_id")
    )
    assert sample_counts.total() == 2400 and [
        sample_counts[i] for i in range(3)
    ] == pytest.approx([400, 800, 1200], abs=55)
    mix_plan.explain()
    physical_plan = capsys.readouterr().out
    assert not any(
        keyword in physical_plan for keyword in ("Python", "Arrow", "Pandas")
    )


def test_sample_matches_reference_pareto_sampling_with_length_outlier(spark):
    rows = [
        (doc_id, generate_text(doc_id, 1 + doc_id * 37 % 900), None, "a")
        for doc_id in range(400)
    ] + [(400, LONG_TEXT, None, "a")]
    docs = make_documents(spark, rows)
    sizes = {row[0]: len(split_words(row[1])) for row in rows}
    hashes = dict(
        docs.selectExpr(
            "doc_id", "(shiftrightunsigned(xxhash64(0, doc_id, text), 12) + 0.5D)"
        ).collect()
    )
    remaining_budget = 0.3 * sum(sizes.values())
    scale = remaining_budget / sum(size * math.log1p(size) for size in sizes.values())

    def pareto_rank(doc_id):
        uniform = hashes[doc_id] / 2**52
        inclusion_prob = scale * math.log1p(sizes[doc_id])
        return uniform / (1 - uniform) / (inclusion_prob / (1 - inclusion_prob))

    expected, cumulative_size = {}, 0
    for doc_id in sorted(sizes, key=pareto_rank):
        expected[doc_id], cumulative_size = (
            1 + (cumulative_size + sizes[doc_id] / 2 <= remaining_budget),
            cumulative_size + sizes[doc_id],
        )
    assert (
        dict(values(plan_source_mix(docs, {"a": 1}, 1.3), "doc_id", "copies"))
        == expected
    )


def test_mix_approximates_targets_on_edge_cases_regardless_of_partitioning(spark):
    rng = random.Random(3)
    rows = [
        (
            doc_id,
            generate_text(doc_id, rng.randrange(300)),
            None,
            rng.choice(["a", "a", "c", None]),
        )
        for doc_id in range(300)
    ]
    docs = make_documents(spark, rows + EDGE_CASE_ROWS)
    weights = {"a": 3, "b": 20, "c": 0.5, None: 1, "absent": 9}
    mix_rows = collect_records(plan_source_mix(docs, weights, max_copies=3))
    target_errors = defaultdict(float)
    for row in mix_rows:
        assert row["size"] == len(split_words(row["text"])) and 0 <= row[
            "copies"
        ] <= 3 * (row["size"] > 0)
        target_errors[row["source"]] += row["size"] * (
            row["copies"] - row["target"] / row["source_size"]
        )
    assert (
        all(abs(target_errors[source]) <= 150 for source in ("a", "c", None))
        and target_errors["é"] == 0
    )

    sampled = sample_mixed_rows(docs.repartition(5), weights, max_copies=3)
    assert sampled.columns == docs.columns
    assert Counter(values(sampled, "doc_id")) == Counter(
        row["doc_id"] for row in mix_rows for _ in range(row["copies"])
    )


def test_empty_input(spark):
    assert assign_shards_by_text(make_documents(spark, []), 3).isEmpty()
    assert plan_source_mix(make_documents(spark, []), (1,)).isEmpty()
