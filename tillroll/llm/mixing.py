"""Mix sources to target weights by allocating a token budget across a hierarchy of groups."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.corpus import pack_documents, unpack_documents
from tillroll.operators.joins import Lookup, null_safe_join
from tillroll.operators.ordered import apply_range_partitioned_window
from tillroll.workspace import materialize, materialize_with_metrics


@dataclass(frozen=True)
class Level:
    """One level of the hierarchy: a grouping column and the relative weights of sibling groups.

    Keys of ``weights`` are group names or tuples giving the full path from the root. Paths take
    precedence over names, and unlisted groups use ``default``. Null is treated as a regular group.
    """

    column: str
    weights: Mapping[str | tuple | None, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < math.inf for weight in [*self.weights.values(), self.default]
        ):
            raise ValueError(
                f"The weights of {self.column} must be finite and not negative."
            )

    def weight(self, path: Sequence[str]) -> Column:
        """Return the weight of the group identified by the ``path`` columns."""
        cases = []
        for key in sorted(self.weights, key=lambda key: not isinstance(key, tuple)):
            columns, names = (
                (path, key) if isinstance(key, tuple) else (path[-1:], [key])
            )
            key_values = F.array(*(F.lit(name).cast("string") for name in names))
            cases.append(
                F.when(F.array(*columns) == key_values, float(self.weights[key]))
            )
        return F.coalesce(*cases, F.lit(float(self.default)))


@dataclass(frozen=True)
class Mixture:
    """Sampled documents, and the ``tokens``, ``budget`` and ``chosen`` token counts per leaf."""

    documents: DataFrame
    leaves: DataFrame


def word_count() -> Column:
    """Count the whitespace-separated words in ``text`` as a cheap estimate of its token count."""
    return F.regexp_count("text", F.lit(r"\S+"))


def mix_sources(
    docs: DataFrame,
    levels: Sequence[Level],
    total_tokens: int | None = None,
    max_epochs: float = 2.0,
    seed: int = 0,
    tokens: Column | None = None,
) -> Mixture:
    """Upsample and downsample documents so that each group's token share matches its weight.

    ``total_tokens`` is the budget and defaults to the corpus token count. Each leaf is capped at
    ``max_epochs`` times its own tokens. Any shortfall is redistributed to its siblings in
    proportion to their weights, and to the parent's siblings only once those are at capacity.
    Budget beyond the total capacity is left unused, and groups with weight 0 are excluded.

    A leaf's documents form a sequence of epochs, each shuffled using ``seed``. The sample is the
    prefix of that sequence whose token count is closest to the leaf's budget. The output has one
    row per sampled copy, with ``n_tokens``, a zero-based ``epoch`` and ``epoch_order``, the sort
    key within that epoch. ``tokens`` is the token count expression and defaults to the word count.
    Documents with no tokens, such as null and empty texts, are never sampled. Rows in a leaf that
    share an id, including null, are kept or dropped together. An empty corpus returns an empty
    mixture.

    Only ids and counts are sorted. The full texts are then filtered by each leaf's cutoff.
    """
    if not levels or max_epochs <= 0 or (total_tokens or 0) < 0:
        raise ValueError(
            "A mixture needs a level, some epochs and a budget that is not negative."
        )
    leaf_keys = [f"level_{depth}" for depth in range(len(levels))]
    packed_docs = pack_documents(
        docs,
        "doc_id",
        F.greatest(word_count() if tokens is None else tokens, F.lit(0))
        .cast("bigint")
        .alias("n"),
        *(
            F.col(level.column).cast("string").alias(name)
            for level, name in zip(levels, leaf_keys)
        ),
    )
    token_counts, metrics = materialize_with_metrics(
        packed_docs.drop("document"), tokens=F.sum("n")
    )
    grouped_by_leaf = token_counts.filter("n > 0").groupBy(
        F.lit("all").alias("root"), *leaf_keys
    )
    leaf_totals = materialize(grouped_by_leaf.agg(F.sum("n").alias("tokens")))
    total_budget = (metrics["tokens"] or 0) if total_tokens is None else total_tokens
    budgets = Lookup(
        _allocate_leaf_budgets(
            leaf_totals, leaf_keys, levels, total_budget, max_epochs
        ).selectExpr(
            "*", "budget div tokens as whole_epochs", "budget % tokens as rest"
        ),
        *leaf_keys,
    )

    def sampling_hash(epoch_col: str) -> Column:
        return F.xxhash64(F.lit(seed), F.col(epoch_col).cast("bigint"), "doc_id")

    last_epoch = budgets.attach(token_counts).withColumn(
        "draw", sampling_hash("whole_epochs")
    )
    plan = Lookup(
        null_safe_join(
            budgets.table,
            _find_sampling_cutoffs(last_epoch, leaf_keys),
            leaf_keys,
            "left",
        ),
        *leaf_keys,
    )

    within_cutoff = F.coalesce(
        sampling_hash("whole_epochs") <= F.col("last_draw"), F.lit(False)
    )
    sampled_docs = (
        plan.attach(packed_docs)
        .withColumn(
            "copies", F.col("whole_epochs").cast("int") + within_cutoff.cast("int")
        )
        .withColumn(
            "epoch",
            F.expr("explode(if(n * copies > 0, sequence(0, copies - 1), null))"),
        )
    )
    return Mixture(
        unpack_documents(
            sampled_docs,
            n_tokens=F.col("n"),
            epoch=F.col("epoch"),
            epoch_order=sampling_hash("epoch"),
        ),
        plan.table.select(
            *(
                F.col(name).alias(level.column)
                for level, name in zip(levels, leaf_keys)
            ),
            "tokens",
            "budget",
            F.expr("whole_epochs * tokens + nvl(prefix_tokens, 0)").alias("chosen"),
        ),
    )


def _allocate_leaf_budgets(
    leaf_totals: DataFrame,
    leaf_keys: list[str],
    levels: Sequence[Level],
    total_budget: int,
    max_epochs: float,
) -> DataFrame:
    """Allocate ``total_budget`` top-down, one level at a time.

    A group's capacity is the sum over its leaves, so budget is redistributed to its siblings only
    after all of its leaves reach capacity.
    """
    weights = [
        level.weight(leaf_keys[: depth + 1]) for depth, level in enumerate(levels)
    ]
    is_eligible = F.array_min(F.array(*weights)) > 0
    leaf_totals = leaf_totals.withColumn(
        "wanted", F.when(is_eligible, F.col("tokens")).otherwise(0)
    )
    groups = (
        leaf_totals.select("root")
        .distinct()
        .withColumn("budget", F.lit(float(total_budget)))
    )
    for depth, weight in enumerate(weights):
        parent_keys = ["root", *leaf_keys[:depth]]
        children = (
            leaf_totals.groupBy(*parent_keys, leaf_keys[depth])
            .agg(
                F.sum("tokens").alias("tokens"),
                (F.sum("wanted") * max_epochs).alias("capacity"),
            )
            .withColumn("weight", weight)
        )
        rates = _compute_allocation_rates(
            children, groups.select(*parent_keys, "budget"), parent_keys
        )
        groups = null_safe_join(children, rates, parent_keys, "left").withColumn(
            "budget", F.expr("least(capacity, weight * nvl(rate, 0))")
        )
    return groups.select(
        *leaf_keys, "tokens", F.round("budget").cast("bigint").alias("budget")
    )


def _compute_allocation_rates(
    children: DataFrame, parents: DataFrame, parent_keys: list[str]
) -> DataFrame:
    """Compute each parent's allocation ``rate``, in tokens per unit of weight, by water-filling.

    Children reach capacity in order of capacity / weight. Assuming any prefix of that order is at
    capacity gives a lower bound on the rate for the rest, so the maximum over all prefixes is the
    true rate. Children with equal weight and capacity share one row to keep a long tail compact.
    """
    grouped_children = (
        children.filter("weight > 0")
        .groupBy(*parent_keys, "weight", "capacity")
        .count()
    )
    sort_keys = [F.col("capacity") / F.col("weight"), F.col("weight")]
    sibling_window = Window.partitionBy(*parent_keys)
    preceding_window = sibling_window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    remaining_window = sibling_window.orderBy(*(key.desc() for key in sort_keys))
    running_totals = grouped_children.select(
        *parent_keys,
        F.sum(F.col("capacity") * F.col("count"))
        .over(preceding_window)
        .alias("used_up"),
        F.sum(F.col("weight") * F.col("count"))
        .over(remaining_window)
        .alias("weight_left"),
    )
    return (
        null_safe_join(running_totals, parents, parent_keys)
        .groupBy(*parent_keys)
        .agg(F.expr("max((budget - nvl(used_up, 0)) / weight_left)").alias("rate"))
    )


def _find_sampling_cutoffs(last_epoch: DataFrame, leaf_keys: list[str]) -> DataFrame:
    """Find the last sampling hash per leaf for which at least half the tokens fit in ``rest``."""
    tokens_by_hash = (
        last_epoch.filter("rest > 0 and n > 0")
        .groupBy(*leaf_keys, "rest", "draw")
        .agg(F.sum("n").alias("n"))
    )
    return (
        apply_range_partitioned_window(
            tokens_by_hash, leaf_keys, ["draw"], running={"through": "n"}
        )
        .filter("2 * through - n <= 2 * rest")
        .groupBy(*leaf_keys)
        .agg(F.max("draw").alias("last_draw"), F.max("through").alias("prefix_tokens"))
    )
