"""A word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996), trained on a full corpus.

Every context in the corpus is a candidate, however rare. A context is retained if its next-word distribution diverges
from that of its suffix. Divergence is measured as the gain in leave-one-out log-likelihood, which, unlike the plug-in
estimate, is not inflated by a large vocabulary. The same test selects the weight used to interpolate the context's
counts with its suffix's distribution. The root is an add-one unigram model with an extra symbol for unknown words.

Texts are materialized as blocks of word ids and states, which all later steps read. Only the tree of frequent contexts
is broadcast, and its size has a fixed bound. Its counts and the vocabulary stay in a table sharded by word
(:mod:`cliplake.llm.trunk`), and all other contexts are hash-partitioned across tasks (:mod:`cliplake.llm.branches`).

In the schemas, ``home`` is a context partition, ``room`` is a bucket within it, ``lot`` groups the blocks that are
shuffled together, ``taught`` flags training data, and ``lifts`` holds score deltas.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, shiftright

from cliplake.llm import trunk
from cliplake.llm.arrays import (
    SLICE_ROWS,
    from_binary,
    factorize,
    offsets_to_row_indices,
    runs,
    slices,
    to_binary,
)
from cliplake.llm.blocks import compress_arrays, deserialize_blocks, decompress_arrays
from cliplake.llm.branches import (
    HISTORIES_SCHEMA,
    TokenHistories,
    ContextLevel,
    TokenRouter,
    grow_branches,
    predict,
    build_routed_block,
)
from cliplake.llm.contexts import (
    ROOT_NODE,
    ContextTree,
    SmoothingParams,
    tokenize_batches,
)
from cliplake.llm.saved import load_arrays, save_arrays
from cliplake.llm.tasks import Batches, map_batches, map_groups, compute_num_partitions
from cliplake.operators.skew import is_broadcastable
from cliplake.session import create_scratch_folder, scratch_scope
from cliplake.sources.tables import create_empty_table

TOKENS_PER_SHARD = 2**22
TOKENS_PER_HOME = 2**20

# Tokens with their histories are several times larger than the text, so they are shuffled in multiple passes.
NUM_PASSES = 3

# Contexts that precede less than half this fraction of the tokens are never broadcast, bounding the nodes per depth.
MIN_BROADCAST_SHARE = 2**-16

# Delete shuffle files when their query ends instead of waiting for GC, and keep Arrow batches of packed rows small.
_PASS_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
}

_BLOCKS_SCHEMA = "block long, lot long, taught boolean, doc_ids array<long>, inventory array<binary>, tokens array<binary>"
_BRANCHES_SCHEMA = "home int, room int, levels array<array<binary>>, contexts long"
_SCORE_DELTAS_SCHEMA = "block long, sender int, texts binary, lifts binary"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted suffix tree. ``counts`` has one packed row per non-empty shard, and ``branches`` one per bucket."""

    routing: TokenRouter
    counts: DataFrame
    shards: int
    branches: DataFrame

    @property
    def smoothing(self) -> SmoothingParams:
        return self.routing.smoothing

    @property
    def train_tokens(self) -> int:
        return int(self.smoothing.totals[ROOT_NODE])

    def save(self, spark: SparkSession, path: str) -> None:
        """Copy the counts from scratch space by shard. The tree is written last, so a partial save cannot be loaded."""
        self.counts.write.parquet(f"{path}/counts")
        self.branches.write.parquet(f"{path}/branches")
        (tree, totals, weights, vocab_size), codebook, num_partitions = self.routing
        node_arrays = {
            "keys": tree.keys,
            "parents": tree.parents,
            "totals": totals,
            "weights": weights,
        }
        sizes = {
            "depth": tree.depth,
            "vocabulary": vocab_size,
            "shards": self.shards,
            "homes": num_partitions,
        }
        save_arrays(
            spark, path, "suffix tree", **node_arrays, **sizes, codebook=codebook
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SuffixTreeModel":
        arrays = load_arrays(spark, path, "suffix tree")
        tree = ContextTree(arrays["keys"], arrays["parents"], int(arrays["depth"]))
        smoothing = SmoothingParams(
            tree, arrays["totals"], arrays["weights"], int(arrays["vocabulary"])
        )
        counts = spark.read.schema(trunk.COUNTS_SCHEMA).parquet(f"{path}/counts")
        branches = spark.read.schema(_BRANCHES_SCHEMA).parquet(f"{path}/branches")
        return cls(
            TokenRouter(smoothing, arrays["codebook"], int(arrays["homes"])),
            counts,
            int(arrays["shards"]),
            branches,
        )


def _append_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Append rows to a Parquet table and read it back. ``_PASS_SPARK_CONF`` is set on the session during the write."""
    conf = rows.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _PASS_SPARK_CONF}
    try:
        for name, value in _PASS_SPARK_CONF.items():
            conf.set(name, value)
        rows.write.save(
            path, "parquet", "append", **{"parquet.enable.dictionary": False}
        )
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``. Words are hashed as bytes and never decoded, so invalid UTF-8 is allowed."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def _plan_passes(homes: int, *inputs: DataFrame) -> list[range]:
    num_passes = 1 if all(map(is_broadcastable, inputs)) else NUM_PASSES
    return [
        range(*bounds)
        for bounds in pairwise(
            sorted({homes * i // num_passes for i in range(num_passes + 1)})
        )
    ]


def _encode_blocks(
    batches: Batches, taught: bool, tree: Broadcast, passes: list[range]
) -> Batches:
    partition_id = TaskContext.get().partitionId()
    for block_id, (docs, symbols, offsets) in enumerate(
        tokenize_batches(batches), (2 * partition_id + taught) << 32
    ):
        metadata = {
            "block": [block_id],
            "lot": [partition_id % len(passes)],
            "taught": [taught],
        }
        doc_ids = pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"])
        block = build_routed_block(symbols, offsets, tree.value, passes)
        yield pa.record_batch({**metadata, "doc_ids": doc_ids, **block.columns()})


def _materialize_blocks(
    texts: DataFrame, taught: bool, tree: ContextTree, passes: list[range]
) -> DataFrame:
    encode_fn = partial(
        _encode_blocks,
        taught=taught,
        tree=texts.sparkSession.sparkContext.broadcast(tree),
        passes=passes,
    )
    return _append_and_read(
        map_batches(texts, encode_fn, _BLOCKS_SCHEMA),
        create_scratch_folder(texts.sparkSession, "blocks"),
    )


def _with_counts(
    blocks: DataFrame, model: SuffixTreeModel, num_groups: int, path: str
) -> DataFrame:
    """Join each block with the model's ``counts`` for its pairs, shuffling one group (``lot``) of blocks at a time."""
    shard_counts = trunk.lookup_block_counts(
        blocks, model.counts, model.smoothing, model.shards
    ).repartition("block")
    ordered_counts = expr("listagg(counts) WITHIN GROUP (ORDER BY shard)").alias(
        "counts"
    )
    counts = _append_and_read(
        shard_counts.groupBy("block").agg(ordered_counts),
        create_scratch_folder(blocks.sparkSession, "looked-up"),
    )
    for group_id in range(num_groups):
        group_counts = counts.filter(
            shiftright("block", 33) % num_groups == group_id
        ).hint("merge")
        blocks_with_counts = _append_and_read(
            blocks.filter(col("lot") == group_id).join(group_counts, "block"), path
        )
    return blocks_with_counts


def _fit_trunk(
    taught: DataFrame,
    held_out: DataFrame | None,
    path: str,
    max_depth: int,
    min_divergence: float,
    share: float,
) -> tuple[SuffixTreeModel, DataFrame, list[range]]:
    """Fit the frequent contexts. Return the model without branches, all blocks with their counts, and the passes."""
    if min_divergence <= 0:
        raise ValueError("min_divergence must be positive")
    spark = taught.sparkSession
    inputs = [taught] if held_out is None else [taught, held_out]
    with scratch_scope(spark):
        tree, num_tokens = trunk.find_frequent_contexts(
            taught, max_depth, max(share, MIN_BROADCAST_SHARE)
        )
        if (
            required_share := max(
                TOKENS_PER_HOME / max(num_tokens, 1), MIN_BROADCAST_SHARE
            )
        ) < share:
            tree, _ = trunk.find_frequent_contexts(taught, max_depth, required_share)
        num_shards, num_partitions = (
            compute_num_partitions(spark, num_tokens, limit)
            for limit in (TOKENS_PER_SHARD, TOKENS_PER_HOME)
        )
        passes = _plan_passes(num_partitions, *inputs)
        blocks = reduce(
            DataFrame.union,
            (
                _materialize_blocks(texts, texts is taught, tree, passes)
                for texts in inputs
            ),
        )
        counts = _append_and_read(
            trunk.count_successors(blocks.filter("taught"), tree, num_shards),
            f"{path}/counts",
        )
        smoothing = trunk.fit_smoothing(counts, tree, min_divergence)
        routing = TokenRouter(
            smoothing, trunk.codebook(counts, tree.size, num_shards), num_partitions
        )
        model = SuffixTreeModel(
            routing, counts, num_shards, create_empty_table(spark, _BRANCHES_SCHEMA)
        )
        return model, _with_counts(blocks, model, len(passes), f"{path}/blocks"), passes


def _route_tokens(batches: Batches, routing: Broadcast, turn: int) -> Batches:
    for row, block in deserialize_blocks(batches):
        columns = routing.value.send(
            block,
            from_binary(row["counts"], routing.value.smoothing.count_type)[0],
            turn,
        )
        yield pa.record_batch(
            columns
            | {
                name: pa.repeat(row[name][0], len(columns["home"]))
                for name in ("block", "taught")
            }
        )


def _map_partitions_by_pass(
    blocks: DataFrame,
    model: SuffixTreeModel,
    passes: list[range],
    partition_fn: Callable[..., Batches],
    schema: str,
) -> Iterator[DataFrame]:
    """Apply ``partition_fn`` to each context partition, yielding one DataFrame per pass.

    Each partition receives its stored buckets first, then the training tokens, then all other tokens.
    """
    routing = blocks.sparkSession.sparkContext.broadcast(model.routing)
    for pass_index, partition_ids in enumerate(passes):
        route_fn = partial(_route_tokens, routing=routing, turn=pass_index)
        histories = map_batches(
            blocks.drop("doc_ids"),
            route_fn,
            f"{HISTORIES_SCHEMA}, block long, taught boolean",
        )
        stored_buckets = model.branches.filter(
            col("home").between(partition_ids[0], partition_ids[-1])
        ).drop("contexts")
        routed = stored_buckets.unionByName(histories, allowMissingColumns=True)
        routed = routed.repartitionById(
            len(partition_ids), col("home") - partition_ids.start
        ).sortWithinPartitions(~col("taught"))
        yield map_batches(routed, partial(partition_fn, routing=routing), schema)


def _grow_buckets(
    batches: Batches, routing: Broadcast, min_divergence: float
) -> Batches:
    if batches := list(batches):
        for bucket, _, histories in routing.value.receive(
            pa.Table.from_batches(batches)
        ):
            levels, _ = grow_branches(histories, min_divergence)
            columns = {
                "levels": [[*map(compress_arrays, levels)]],
                "contexts": [sum(len(level.contexts) for level in levels)],
            }
            yield pa.record_batch(
                {
                    "home": batches[0]["home"][:1],
                    "room": pa.array([bucket], pa.int32()),
                    **columns,
                }
            )


def _compute_score_deltas(
    rows: pa.RecordBatch,
    routing: TokenRouter,
    predict_fn: Callable[[int, TokenHistories], np.ndarray],
) -> pa.RecordBatch:
    """Return each history row's ``texts`` and their score deltas, using per-bucket ``predict_fn`` probabilities."""
    text_indices, offsets = from_binary(rows["texts"], np.uint16)
    deltas = np.zeros(len(text_indices))
    for bucket, token_indices, histories in routing.receive(rows):
        deltas[token_indices] = np.log10(
            predict_fn(bucket, histories) / histories.chances
        )
    unique_keys, key_indices = factorize(
        offsets_to_row_indices(offsets) * SLICE_ROWS + text_indices
    )
    bounds = np.searchsorted(unique_keys, np.arange(len(rows) + 1) * SLICE_ROWS)
    sums = {
        "texts": (unique_keys % SLICE_ROWS).astype(np.uint16),
        "lifts": np.bincount(key_indices, deltas),
    }
    columns = {name: to_binary(values, bounds) for name, values in sums.items()}
    return pa.record_batch({"block": rows["block"], "sender": rows["home"], **columns})


def _score_partition(
    batches: Batches, routing: Broadcast, min_divergence: float | None
) -> Batches:
    """Load stored buckets, or fit them on the training tokens (which also scores those), then stream the rest."""
    buckets: dict[int, list[ContextLevel]] = {}

    def fit_bucket(bucket: int, histories: TokenHistories) -> np.ndarray:
        buckets[bucket], probabilities = grow_branches(histories, min_divergence)
        return probabilities

    def split_by_row_type(batch: pa.RecordBatch) -> Batches:
        row_types = np.asarray(batch["taught"].cast(pa.int8()).fill_null(-1))
        return (batch[start:end] for start, end in pairwise(runs(row_types).tolist()))

    split_batches = chain.from_iterable(map(split_by_row_type, batches))
    for is_train, group in groupby(
        split_batches, lambda rows: rows["taught"][0].as_py()
    ):
        if is_train is None:
            for stored in chain.from_iterable(
                rows.select(["room", "levels"]).to_pylist() for rows in group
            ):
                buckets[stored["room"]] = [
                    ContextLevel(*decompress_arrays(level))
                    for level in stored["levels"]
                ]
        elif is_train:
            yield _compute_score_deltas(
                pa.concat_batches(list(group)), routing.value, fit_bucket
            )
        else:
            for chunk in (
                rows[part] for rows in group for part in slices(rows["texts"], 2**21)
            ):
                yield _compute_score_deltas(
                    chunk,
                    routing.value,
                    lambda bucket, histories: predict(
                        histories, buckets.get(bucket, [])
                    ),
                )


def _sum_score_deltas(answers: pa.Table, texts: int = 0) -> np.ndarray:
    """Sum the score deltas for each text in a block. A fixed summation order keeps results bitwise reproducible."""
    answers = answers.sort_by("sender")
    return np.bincount(
        from_binary(answers["texts"], np.uint16)[0],
        from_binary(answers["lifts"], np.float64)[0],
        texts,
    )


def _aggregate_pass_deltas(answers: pa.Table, turn: int) -> pa.Table:
    deltas = _sum_score_deltas(answers)
    text_indices = np.arange(len(deltas), dtype=np.uint16).tobytes()
    sender = pa.array([turn], pa.int32())
    return pa.table(
        {
            "block": answers["block"][:1],
            "sender": sender,
            "texts": [text_indices],
            "lifts": [deltas.tobytes()],
        }
    )


def _score_by_trunk(batches: Batches, smoothing: Broadcast) -> Batches:
    """Yield one list of per-text scores for each block, using only the broadcast tree."""
    model = smoothing.value
    for row, block in deserialize_blocks(batches):
        states, (counts, _) = model.tree.states_of(block.cells), from_binary(
            row["counts"], model.count_type
        )
        root_probs, state_probs, _ = model.chances(states, counts)
        is_known = counts[np.cumsum(model.tree.depths[states] + 1) - 1] > 0
        pair_metrics = (
            is_known.astype(np.int64),
            np.log10(root_probs),
            np.log10(state_probs),
        )
        sums = (
            np.add.reduceat(values.take(block.pairs), block.offsets[:-1])
            for values in pair_metrics
        )
        field_names = [column.split()[0] for column in _SCORES_SCHEMA.split(", ")]
        scores = pa.StructArray.from_arrays(
            [row["doc_ids"].flatten(), np.diff(block.offsets), *sums], field_names
        )
        yield pa.record_batch(
            {
                "block": row["block"],
                "scores": pa.ListArray.from_arrays([0, len(scores)], scores),
            }
        )


def _aggregate_block_scores(parts: pa.Table) -> pa.Table:
    scores = pa.Table.from_struct_array(parts["scores"].combine_chunks().flatten())
    total_scores = scores["score"].to_numpy() + _sum_score_deltas(
        parts.drop_columns("scores"), len(scores)
    )
    return scores.drop_columns("score").append_column("score", [total_scores])


def _score_blocks(
    blocks: DataFrame,
    model: SuffixTreeModel,
    passes: list[range],
    min_divergence: float | None,
) -> DataFrame:
    spark = blocks.sparkSession
    partition_fn = partial(_score_partition, min_divergence=min_divergence)
    path = create_scratch_folder(spark, "lifts")
    for pass_index, pass_deltas in enumerate(
        _map_partitions_by_pass(
            blocks, model, passes, partition_fn, _SCORE_DELTAS_SCHEMA
        )
    ):
        deltas = _append_and_read(
            map_groups(
                pass_deltas,
                ["block"],
                partial(_aggregate_pass_deltas, turn=pass_index),
                _SCORE_DELTAS_SCHEMA,
            ),
            path,
        )
    trunk_score_fn = partial(
        _score_by_trunk, smoothing=spark.sparkContext.broadcast(model.smoothing)
    )
    trunk_scores = map_batches(
        blocks, trunk_score_fn, f"block long, scores array<struct<{_SCORES_SCHEMA}>>"
    )
    return map_groups(
        trunk_scores.unionByName(deltas, allowMissingColumns=True),
        ["block"],
        _aggregate_block_scores,
        _SCORES_SCHEMA,
    )


def fit_suffix_tree(
    docs: DataFrame,
    *,
    max_depth: int = 4,
    min_divergence: float = 3.3,
    broadcast_share: float = 2e-3,
) -> SuffixTreeModel:
    """Fit a suffix tree on every ``text``, tokenized into ASCII-lowercased words followed by one end token.

    A context of up to ``max_depth`` tokens, including the start of a text, is retained if it gains ``min_divergence``
    nats over all the tokens it precedes; the default is the 1% significance level of a likelihood ratio test. Contexts
    that precede ``broadcast_share`` of all tokens, or more than a task should hold, are broadcast; this does not affect
    scores. A null text is treated as empty, and duplicate rows are counted each time. A model fitted on an empty input
    assigns every token probability 1.
    """
    spark = docs.sparkSession
    path = create_scratch_folder(docs.sparkSession, "suffix-tree")
    with scratch_scope(spark):
        texts = _texts(docs.withColumn("doc_id", lit(0)))
        work_dir = create_scratch_folder(spark, "trunk")
        model, blocks, passes = _fit_trunk(
            texts, None, work_dir, max_depth, min_divergence, broadcast_share
        )
        partition_fn = partial(_grow_buckets, min_divergence=min_divergence)
        for buckets in _map_partitions_by_pass(
            blocks, model, passes, partition_fn, _BRANCHES_SCHEMA
        ):
            branches = _append_and_read(buckets, f"{path}/branches")
        return replace(
            model,
            counts=_append_and_read(model.counts, f"{path}/counts"),
            branches=branches,
        )


def score_texts(docs: DataFrame, model: SuffixTreeModel) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known``, and the log10 probability of its text under the root
    unigram model (``base_score``) and under the longest retained suffix before each token (``score``).

    A null or empty text consists of just the end token. Every row is scored, even with a null or duplicate id, and an
    empty input gives an empty result. Other columns are ignored. A task's memory use scales with its longest text.
    """
    spark = docs.sparkSession
    tree = model.smoothing.tree
    passes = _plan_passes(model.routing.homes, docs)
    path = create_scratch_folder(spark, "scores")
    with scratch_scope(spark):
        work_dir = create_scratch_folder(spark, "counted")
        with scratch_scope(spark):
            blocks = _with_counts(
                _materialize_blocks(_texts(docs), False, tree, passes),
                model,
                len(passes),
                work_dir,
            )
        return _append_and_read(_score_blocks(blocks, model, passes, None), path)


def fit_and_score(
    taught: DataFrame,
    held_out: DataFrame,
    *,
    max_depth: int = 4,
    min_divergence: float = 3.3,
    broadcast_share: float = 2e-3,
) -> DataFrame:
    """Fit on the training set ``taught`` and score both inputs as in :func:`score_texts`, adding ``train_tokens``.

    Rare contexts are used in the task that counts them and never persisted, so each token is shuffled once, not twice.
    """
    spark = taught.sparkSession
    path = create_scratch_folder(taught.sparkSession, "scores")
    with scratch_scope(spark):
        texts = (_texts(taught), _texts(held_out))
        work_dir = create_scratch_folder(spark, "trunk")
        model, blocks, passes = _fit_trunk(
            *texts, work_dir, max_depth, min_divergence, broadcast_share
        )
        scores = _append_and_read(
            _score_blocks(blocks, model, passes, min_divergence), path
        )
    return scores.withColumn("train_tokens", lit(model.train_tokens).cast("long"))
