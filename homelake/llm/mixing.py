"""Mix sources to target weights using capped water-filling, and upsample or downsample documents to match."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from homelake.llm.expressions import WORD_PATTERN, sampling_hash, text_or_empty
from homelake.llm.ranking import find_weighted_cutoffs
from homelake.operators.joins import join_lookup
from homelake.operators.numbering import number_rows
from homelake.session import materialize_summary, materialize


def _source_key() -> Column:
    """Build a null-safe join key for ``source``. Structs compare equal even when their fields are null."""
    return struct(col("source").cast("string").alias("source")).alias("key")


def _is_sampled() -> Column:
    """Check whether a document's seeded position is within the cutoff for its source's fractional epoch."""
    return expr("(position <= cut) IS TRUE")


def _reduces_target_error() -> Column:
    """Check whether toggling a document's sample membership moves its source towards the target without overshooting."""
    return expr("size BETWEEN 1 AND abs(miss)") & (_is_sampled() == (col("miss") > 0))


def _repeat_count() -> Column:
    is_toggled = (_reduces_target_error() & expr("position <= second_cut")).eqNullSafe(
        True
    )
    return col("whole_epochs") + (_is_sampled() != is_toggled).cast("int")


@dataclass(frozen=True, eq=False)
class MixPlan:
    """A sampling plan that determines how many times each document appears in the mix.

    ``traits`` holds the expressions for a document's source ``key``, seeded ``position`` and ``size``, and ``sized``
    holds their values for each row. Applying the mix needs only ``traits`` and ``plan``, which has one row per source.
    """

    plan: DataFrame
    sized: DataFrame
    traits: Sequence[Column]

    def ledger(self) -> DataFrame:
        """Return the sampling result for each row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (total size of all copies),
        ``copies`` and ``source``.
        """
        joined = join_lookup(self.sized, self.plan, ["key"]).withColumn(
            "copies", _repeat_count()
        )
        return joined.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "copies * size AS taken",
            "copies",
            "key.source",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Emit each row of ``docs`` the planned number of times. Copies are identical, including their id."""
        joined = join_lookup(
            docs.select(struct("*").alias("row"), *self.traits), self.plan, ["key"]
        )
        return joined.select(
            "row", explode(array_repeat(lit(True), _repeat_count().cast("int")))
        ).select("row.*")


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code-point order with nulls last."""
    order = asc_nulls_last("source")
    sources = (
        docs.select(col("source").cast("string")).distinct().repartitionByRange(order)
    )
    ranked = number_rows(
        materialize(sources.withColumn("block", spark_partition_id())),
        [],
        [order],
        "rank",
    )
    weights = lit([float(weight) for weight in pattern])
    return ranked.select(
        "source", weights[(col("rank") % len(pattern)).cast("int")].alias("weight")
    )


def allocate_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target``: its share of ``budget`` by ``weight``, up to ``max_epochs`` times ``source_size``.

    Sources above their cap are clamped and the excess is redistributed by weight until no source exceeds its cap.
    If the caps sum to less than the budget, every source with a positive weight gets its cap.
    """
    weight = col("weight")
    cap = float(max_epochs) * col("source_size")
    level, prev_n_clamped = 0.0, -1
    while True:
        is_clamped = (weight > 0) & (level * weight >= cap)
        n_clamped, clamped_size, unclamped_weight = sources.agg(
            count_if(is_clamped),
            F.sum(when(is_clamped, cap).otherwise(0.0)),
            F.sum(when(~is_clamped, weight)),
        ).first()
        if n_clamped == prev_n_clamped or not unclamped_weight:
            return sources.withColumn("target", least(cap, level * weight))
        level = max(level, (budget - clamped_size) / unclamped_weight)
        prev_n_clamped = n_clamped


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
    size: Column | None = None,
) -> MixPlan:
    """Plan a mix of ``budget_share`` times the corpus size, using the ``weight`` of each ``source`` in ``weights``.

    ``size`` is the document size expression and defaults to the word count (zero for null text). Every document is
    included once per whole epoch in its source's target. The remaining fractional epoch is sampled deterministically
    in a seeded order, leaving the source within half a document of its target. Since that document may be very large,
    a second pass in the same order adds or removes documents that are no larger than the residual error.

    A null source is treated like any other. Sources with no positive weight or with zero size are excluded, and
    multiple weights for one source are summed. Rows with the same id and text are counted individually and sampled
    together.
    """
    if budget_share < 0 or max_epochs <= 0:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be positive"
        )
    doc_size = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN))
        if size is None
        else greatest(size, lit(0))
    )
    position = sampling_hash(lit(seed), "doc_id", text_or_empty())
    sampling_columns = [
        _source_key(),
        position.alias("position"),
        doc_size.cast("bigint").alias("size"),
    ]
    doc_sizes = materialize(docs.select("doc_id", *sampling_columns))
    source_weights = weights.select(
        _source_key(), greatest(col("weight").cast("double"), lit(0.0)).alias("weight")
    )
    sources = materialize_summary(
        doc_sizes.unionByName(source_weights, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            F.sum("size").alias("source_size"),
            zeroifnull(F.sum("weight")).alias("weight"),
        )
        .filter("source_size IS NOT NULL")
    )
    corpus_size = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = allocate_targets(
        sources, budget_share * corpus_size, max_epochs
    ).selectExpr(
        "key",
        "source_size",
        "target",
        "floor(target / greatest(source_size, 1)) AS whole_epochs",
    )
    fractional_targets = targets.selectExpr(
        "key", "target - whole_epochs * source_size AS goal"
    ).filter("goal > 0")
    return MixPlan(
        materialize_summary(
            join_lookup(
                targets,
                _compute_sampling_cutoffs(doc_sizes, fractional_targets),
                ["key"],
                "left",
            )
        ),
        doc_sizes,
        sampling_columns,
    )


def _compute_sampling_cutoffs(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each source's ``cut`` nearest its ``goal``, the residual error ``miss`` and a corrective ``second_cut``."""
    weighted_docs = doc_sizes.withColumn("weight", col("size"))
    cutoffs = join_lookup(
        targets, find_weighted_cutoffs(weighted_docs, targets, "key"), ["key"]
    )
    residual = F.sum(when(_is_sampled(), col("size")).otherwise(0)) - col("goal")
    residuals = materialize_summary(
        join_lookup(doc_sizes, cutoffs, ["key"])
        .groupBy("key", "cut", "goal")
        .agg(residual.alias("miss"))
    )
    candidates = join_lookup(weighted_docs, residuals, ["key"]).filter(
        _reduces_target_error()
    )
    second_cutoffs = find_weighted_cutoffs(
        candidates, residuals.selectExpr("key", "abs(miss) AS goal"), "key"
    )
    return join_lookup(
        residuals.drop("goal"),
        second_cutoffs.withColumnRenamed("cut", "second_cut"),
        ["key"],
        "left",
    )
