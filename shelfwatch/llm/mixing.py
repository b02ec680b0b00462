"""Weighted source mixing by hash-threshold sampling, using only DataFrame operations.

Each document gets a deterministic sampling hash (the ``draw`` column). A source is repeated in full as many times as
fits in its target, and the remainder comes from documents whose hash is below the source's threshold. The threshold
is found from a histogram of sizes by source and hash prefix, refining only the bucket in which the budget runs out.
Documents are never sorted, and mixes are nested: a larger target selects a superset of what a smaller one selects.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.operators.groups import skew_safe_join, union_by_name
from shelfwatch.operators.ordered import total, with_running_aggregates
from shelfwatch.operators.sizes import repartition_small_input
from shelfwatch.sources.scratch import materialize

_WORD = r"[^\x20\x09-\x0D]+"
_DRAW_BITS = 60
_BUCKET_BITS = 12


class SourceMixer:
    """Computes the sizes of documents (``doc_id, source, text``) once, then plans and applies any number of mixes.

    A document's size is its word count, split on ASCII whitespace, or 0 for a null text. Null is treated as a regular
    source. The sampling hash depends on ``doc_id``, ``text`` and ``seed``, so results are deterministic. Duplicate
    rows are all counted and get the same number of copies. Empty input produces empty results. Other columns are
    ignored, except that ``mixed`` passes them through.
    """

    def __init__(self, docs: DataFrame, seed: int = 0):
        self._docs = docs
        self._draw = F.shiftrightunsigned(
            F.xxhash64("doc_id", "text", F.lit(seed)), 64 - _DRAW_BITS
        ).alias("draw")
        size = (
            F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0))
            .cast("bigint")
            .alias("size")
        )
        rows = repartition_small_input(docs.select("doc_id", "source", "text"))
        self._measured = materialize(
            rows.select("doc_id", "source", _source_key(), size, self._draw)
        )
        self._sources = materialize(
            self._measured.groupBy("key", "source").agg(
                F.sum("size").alias("source_size")
            )
        )

    def repeating_weights(self, pattern: Sequence[float]) -> DataFrame:
        """Return ``source, weight`` rows, cycling ``pattern`` over the sources in code point order, nulls last."""
        single_group = self._sources.withColumn("group", F.lit(0))
        ranked = with_running_aggregates(
            single_group, ["group"], ["key"], place=total(F.lit(1))
        )
        weight = F.get(
            F.lit([float(weight) for weight in pattern]),
            (F.col("place") % len(pattern)).cast("int"),
        )
        return ranked.select("source", weight.alias("weight"))

    def plan(
        self, weights: DataFrame, total_share: float, max_repeats: float
    ) -> DataFrame:
        """Return one row per source with its ``source_size``, ``target``, full ``passes`` and ``threshold``.

        A budget of ``total_share`` times the corpus size is allocated by ``weights`` (``source, weight``). Targets
        are capped at ``max_repeats`` times the source size, and the excess is redistributed to the other sources by
        weight. Multiple weights for a source are summed, and sources without a positive weight get nothing. A source's
        sampled size is within half a document of its target, treating duplicate rows as one document.
        """
        targets = self._targets(weights, total_share, max_repeats)
        passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
        targets = materialize(targets.withColumn("passes", passes))
        budgets = targets.selectExpr(
            "key", "target - passes * source_size AS budget"
        ).filter("budget > 0")
        return materialize(
            targets.join(self._thresholds(budgets), "key", "left").fillna(
                0, ["threshold"]
            )
        )

    def decisions(self, plan: DataFrame) -> DataFrame:
        """Return each row's ``doc_id, source, size, source_size, target`` and its number of ``copies`` in the mix."""
        with_plan = skew_safe_join(
            self._measured, plan.drop("source"), ["key"], spread_by=["draw"]
        )
        return with_plan.select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            _num_copies().alias("copies"),
        )

    def mixed(self, plan: DataFrame) -> DataFrame:
        """Sample and repeat the documents according to ``plan``, preserving all columns."""
        rows = self._docs.select(_source_key(), self._draw, F.struct("*").alias("row"))
        with_plan = skew_safe_join(rows, plan, ["key"], spread_by=["draw"])
        return with_plan.select(
            F.inline(F.array_repeat("row", _num_copies().cast("int")))
        )

    def _targets(
        self, weights: DataFrame, total_share: float, max_repeats: float
    ) -> DataFrame:
        """Allocate targets by water-filling: raise the size per unit weight until no more sources hit their cap."""
        weights = weights.groupBy(_source_key()).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        sources = materialize(
            self._sources.join(weights.filter("weight > 0"), "key", "left").fillna(
                0.0, ["weight"]
            )
        )
        weight = F.col("weight")
        cap = F.col("source_size") * float(max_repeats)
        scale, prev_capped_count = 0.0, None
        while True:
            is_capped = weight * scale > cap
            remaining_budget = F.sum("source_size") * total_share - F.sum(
                F.when(is_capped, cap).otherwise(0.0)
            )
            size_per_weight = F.try_divide(
                remaining_budget, F.sum(F.when(~is_capped, weight))
            )
            capped_count, next_scale = sources.agg(
                F.count_if(is_capped), size_per_weight
            ).first()
            if capped_count == prev_capped_count or next_scale is None:
                return sources.withColumn("target", F.least(weight * scale, cap)).drop(
                    "weight"
                )
            scale = max(scale, next_scale)
            prev_capped_count = capped_count

    def _thresholds(self, budgets: DataFrame) -> DataFrame:
        """Find the hash threshold that brings each source's sampled size closest to its ``budget``."""
        unresolved = budgets.withColumn("bucket", F.lit(0).cast("bigint"))
        resolved = []
        for shift in range(_DRAW_BITS, 0, -_BUCKET_BITS):
            rows = self._measured.withColumn("bucket", F.shiftright("draw", shift))
            histogram = (
                skew_safe_join(
                    rows, unresolved, ["key", "bucket"], spread_by=["draw"], how="inner"
                )
                .groupBy(
                    "key",
                    "budget",
                    F.shiftright("draw", shift - _BUCKET_BITS).alias("bucket"),
                )
                .agg(
                    F.sum("size").alias("size"),
                    F.min("draw").alias("lowest"),
                    F.max("draw").alias("highest"),
                )
            )
            preceding_size = F.sum("size").over(
                Window.partitionBy("key").orderBy("bucket")
            ) - F.col("size")
            remaining_budgets = histogram.withColumn(
                "budget", F.col("budget") - preceding_size
            )
            boundary = materialize(
                remaining_budgets.filter("budget > 0 AND budget <= size")
            )
            threshold = "lowest + if(2 * budget >= size, 1, 0) AS threshold"
            resolved.append(
                boundary.filter("lowest = highest").selectExpr("key", threshold)
            )
            unresolved = boundary.filter("lowest < highest").select(
                "key", "budget", "bucket"
            )
            if unresolved.isEmpty():
                break
        return union_by_name(resolved)


def _source_key() -> Column:
    """Build a non-null join key that sorts in the same order as ``source``, nulls last."""
    return F.coalesce(F.concat(F.lit("+"), F.col("source")), F.lit("-")).alias("key")


def _num_copies() -> Column:
    return F.col("passes") + (F.col("draw") < F.col("threshold")).cast("int")
