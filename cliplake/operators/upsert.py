"""Upserts with per-column merge policies, for tables that do not support ``MERGE INTO``."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    first,
    greatest,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from cliplake.operators.skew import materialize_if_large, is_broadcastable
from cliplake.session import materialize


@dataclass(frozen=True)
class MergePolicy:
    """Rules for applying source rows, sorted by ``order``, to the target row with the same non-null ``keys``.

    ``overwrite`` columns take the last value, ``overwrite_if_present`` columns take the last non-null value, and
    ``keep`` columns are set only on insert. Other target columns are left unchanged.

    The optional ``stamp`` column stores the leading ``order`` value of the latest merged row. Late-arriving rows
    older than that value do not overwrite existing values.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    overwrite: tuple[str, ...] = ()
    overwrite_if_present: tuple[str, ...] = ()
    keep: tuple[str, ...] = ()
    stamp: str | None = None

    def for_source(self, sparse: bool) -> "MergePolicy":
        """Adapt the policy to a source. If it is ``sparse``, nulls mean "not reported" and never overwrite a value."""
        if not sparse:
            return self
        return replace(
            self,
            overwrite=(),
            overwrite_if_present=self.overwrite + self.overwrite_if_present,
        )


def split_affected_rows(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the target into rows that the batch may affect and rows that it cannot.

    If the batch's keys are small enough to broadcast, most of a large table is copied without a shuffle. Otherwise
    every row is treated as affected.
    """
    if is_broadcastable(target) or not is_broadcastable(
        key_df := materialize_if_large(batch.select(*keys).distinct())
    ):
        return target, target.limit(0)
    return target.join(key_df, list(keys), "semi"), target.join(
        key_df, list(keys), "anti"
    )


@dataclass(frozen=True)
class Merge:
    """Source rows from any number of runs, and the policy for merging them into a table.

    ``fallbacks`` replace nulls in the source; for ``overwrite_if_present`` columns they apply only on insert.
    ``derived`` columns are computed from the merged columns for every row.
    """

    source: DataFrame
    policy: MergePolicy
    fallbacks: Mapping[str, Column] = field(default_factory=dict)
    derived: Mapping[str, Column] = field(default_factory=dict)

    def into(self, target: DataFrame | None) -> DataFrame:
        """Return the merged target, with a ``change`` column marking each row as inserted, updated or unchanged.

        The source is first aggregated to one row per key, so a hot key shuffles only one row per task, and multiple
        runs merge in a single pass with the same result as merging them in sequence. A missing target counts as empty.
        """
        target = self._marked(target)
        updates = self._reduced()
        if not is_broadcastable(target):
            updates = materialize(updates, "batch")
        affected, unaffected = split_affected_rows(target, updates, self.policy.keys)
        joined = affected.join(updates, list(self.policy.keys), "full").unionByName(
            unaffected, allowMissingColumns=True
        )
        return self._resolved(joined, target)

    def changes(self, target: DataFrame | None) -> DataFrame:
        """Return ``change`` and ``changed_columns`` for each key and run that inserts or modifies a row.

        A run is a value of the leading ``order`` column. The state of each key is computed after every run, so a single
        pass finds the same changes as one merge per run. Values are compared with exact, null-safe equality.
        """
        policy = self.policy
        keys = list(self.policy.keys)
        run_col = self.policy.order[0]
        by_run = materialize_if_large(self._reduced(run_col))
        window = Window.partitionBy(*keys).orderBy(run_col)
        latest = (
            last(f"_present.{name}", True).over(window).alias(name)
            for name in policy.overwrite_if_present
        )
        running_cols = {
            "_first": first("_first").over(window),
            "_present": struct(*latest),
        }
        run_states = by_run.withColumns(
            {
                name: value
                for name, value in running_cols.items()
                if name in by_run.columns
            }
        )
        states = run_states.unionByName(
            by_run.select(*keys).distinct(), allowMissingColumns=True
        )

        target = self._marked(target)
        joined = states.join(
            split_affected_rows(target, by_run, keys)[0], keys, "left"
        ).filter("_merged OR _stored")
        tracked = sorted(
            {*policy.overwrite, *policy.overwrite_if_present, *self.derived}
        )
        versions = self._resolved(joined, target, run_col).withColumn(
            "_before", lag(struct(*tracked)).over(window)
        )
        is_new = isnull("_before")
        changed_cols = (
            when(~is_new & ~col(name).eqNullSafe(col("_before")[name]), name)
            for name in tracked
        )
        return versions.select(
            *keys,
            run_col,
            when(is_new, "inserted").otherwise("updated").alias("change"),
            array_compact(array(*changed_cols)).alias("changed_columns"),
        ).filter(
            f"{run_col} IS NOT NULL AND (change = 'inserted' OR size(changed_columns) > 0)"
        )

    def _marked(self, target: DataFrame | None) -> DataFrame:
        existing = (
            self.source.select(*self.policy.keys).limit(0)
            if target is None
            else target.drop("change")
        )
        return existing.withColumn("_stored", lit(True))

    def _reduced(self, *extra_keys: str) -> DataFrame:
        policy = self.policy
        fallbacks = self.fallbacks
        order = struct(*self.policy.order)

        def with_fallbacks(names: Sequence[str]) -> Column:
            return struct(
                *(
                    coalesce(name, fallbacks.get(name, name)).alias(name)
                    for name in names
                )
            )

        insert_cols = [
            *policy.keep,
            *(name for name in policy.overwrite_if_present if name in fallbacks),
        ]
        latest = (
            max_by(name, when(isnotnull(name), order)).alias(name)
            for name in policy.overwrite_if_present
        )
        agg_specs = [
            (insert_cols, min_by(with_fallbacks(insert_cols), order).alias("_first")),
            (
                policy.overwrite,
                max_by(with_fallbacks(policy.overwrite), order).alias("_last"),
            ),
            (policy.overwrite_if_present, struct(*latest).alias("_present")),
            (policy.stamp, F.max(policy.order[0]).alias("_newest")),
        ]
        agg_exprs = (expr for names, expr in agg_specs if names)
        return self.source.groupBy(*policy.keys, *extra_keys).agg(
            lit(True).alias("_merged"), *agg_exprs
        )

    def _resolved(
        self, joined: DataFrame, target: DataFrame, *passthrough_cols: str
    ) -> DataFrame:
        """Compute the merged columns from target rows joined with the aggregated source rows."""
        policy = self.policy
        columns = {name: col(name) for name in target.columns if name != "_stored"}

        def target_col(name: str | None) -> Column:
            return columns.get(name, lit(None))

        is_new = isnull("_stored")
        is_unmatched = isnull("_merged")
        retain = (
            is_unmatched | (col("_newest") < target_col(policy.stamp))
            if policy.stamp
            else is_unmatched
        )

        def merge_non_null(name: str) -> Column:
            insert_value = (
                when(is_new, col(f"_first.{name}"))
                if name in self.fallbacks
                else lit(None)
            )
            return coalesce(
                when(retain, target_col(name)),
                f"_present.{name}",
                target_col(name),
                insert_value,
            )

        merged_cols = {
            **columns,
            **{
                name: when(retain, target_col(name)).otherwise(col(f"_last.{name}"))
                for name in policy.overwrite
            },
            **{name: merge_non_null(name) for name in policy.overwrite_if_present},
            **{
                name: when(is_new, col(f"_first.{name}")).otherwise(target_col(name))
                for name in policy.keep
            },
            **(
                {policy.stamp: greatest("_newest", target_col(policy.stamp))}
                if policy.stamp
                else {}
            ),
            "change": when(is_new, "inserted")
            .when(is_unmatched, "unchanged")
            .otherwise("updated"),
        }
        merged = joined.select(
            *(column.alias(name) for name, column in merged_cols.items()),
            *passthrough_cols,
        )
        return merged.withColumns(self.derived)


def upsert(
    target: DataFrame | None, source: DataFrame, policy: MergePolicy
) -> DataFrame:
    return Merge(source, policy).into(target)
