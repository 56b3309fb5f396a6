"""Mixing sources to target weights by hierarchical token budget allocation."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    inline,
    lit,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tablelearn.functions import literals
from tablelearn.llm.rows import group_key, unwrap_rows, wrap_rows
from tablelearn.operators.lookup import join_lookup
from tablelearn.operators.ordering import with_running_totals
from tablelearn.sources.scratch import materialize_to_parquet


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the mixture tree, such as domain, language or source.

    ``branch`` is a SQL expression for a document's branch name at this level. Siblings split their
    parent's budget in proportion to their ``weights``. Unlisted and null names use the ``default``
    weight, and a branch with weight 0 gets no budget.
    """

    branch: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < math.inf for weight in (self.default, *self.weights.values())
        ):
            raise ValueError(f"weights must be finite and not negative: {self}")

    def weight_of(self, name: Column) -> Column:
        """Look up a branch's weight by name, falling back to ``default``."""
        weight_map = expr(literals.nested(dict(self.weights), "MAP<STRING, DOUBLE>"))
        return coalesce(try_element_at(weight_map, name), lit(float(self.default)))


@dataclass(frozen=True)
class MixtureConfig:
    """The levels of the mixture tree, from root to leaf, and the token ``budget`` to allocate.

    The budget defaults to the corpus's total token count. No document is used more than
    ``max_epochs`` times.
    """

    levels: Sequence[MixtureLevel]
    budget: int | None = None
    max_epochs: int = 2
    seed: int = 42

    def __post_init__(self):
        if not self.levels or self.max_epochs < 1 or (self.budget or 0) < 0:
            raise ValueError(
                f"a recipe needs a level, an epoch and no negative budget: {self}"
            )

    def path(self) -> list[Column]:
        """Return the expression for a document's branch name at each level."""
        return [expr(level.branch).cast("string") for level in self.levels]

    def draw(self) -> Column:
        """Return the partial epoch's sort key: a seeded hash of ``full_epochs`` and ``id``."""
        return xxhash64(lit(self.seed), "full_epochs", "id")


def plan_mixture(
    docs: DataFrame, config: MixtureConfig, n_tokens: Column, id_column: str = "doc_id"
) -> DataFrame:
    """Compute ``path``, ``tokens``, ``budget``, ``full_epochs`` and ``last_draw`` for each leaf.

    A branch's capacity is ``max_epochs`` times its token count. Any shortfall is redistributed to
    its siblings by weight, and moves up a level only when all siblings are at capacity. Each leaf
    then selects documents epoch by epoch, in a different seeded order per epoch, and stops at the
    document boundary nearest to its budget. ``last_draw`` is that cutoff in the partial epoch.

    Null or negative token counts are treated as 0, and a leaf without tokens selects nothing. Rows
    of a leaf with the same id, including duplicates and null ids, are selected or dropped together.
    Neither the tree nor a leaf is collected on a single node, so either can be arbitrarily large.
    """
    path = config.path()
    doc_sizes = materialize_to_parquet(
        docs.select(
            group_key(*path).alias("leaf"),
            array(*path).alias("path"),
            col(id_column).alias("id"),
            greatest(n_tokens.cast("bigint"), lit(0)).alias("size"),
        )
    )
    leaves = materialize_to_parquet(
        doc_sizes.groupBy("leaf", "path").agg(F.sum("size").alias("tokens"))
    )
    budgets = materialize_to_parquet(
        leaves.join(_allocate_leaf_budgets(leaves, config), "leaf", "left").selectExpr(
            *leaves.columns,
            "nvl(bigint(round(share)), 0) AS budget",
            "budget div greatest(tokens, 1) AS full_epochs",
        )
    )
    remainders = budgets.selectExpr(
        "leaf", "full_epochs", "budget - full_epochs * tokens AS rest"
    )
    candidates = join_lookup(doc_sizes, remainders.filter("rest > 0"), "leaf")
    tokens_by_hash = candidates.groupBy(
        "leaf", "rest", config.draw().alias("draw")
    ).agg(F.sum("size").alias("n"))
    cutoffs = (
        with_running_totals(tokens_by_hash, ["leaf"], ["draw"], ["n"])
        .filter("2 * running_n - n <= 2 * rest")
        .groupBy("leaf")
        .agg(F.max("draw").alias("last_draw"))
    )
    return materialize_to_parquet(budgets.join(cutoffs, "leaf", "left"))


def apply_mixture(
    docs: DataFrame,
    config: MixtureConfig,
    plan: DataFrame,
    id_column: str = "doc_id",
    epoch_column: str | None = "epoch",
) -> DataFrame:
    """Return each document once for every epoch in which the plan for ``config`` selects it.

    The zero-based epoch is added as ``epoch_column`` unless that is None. This is only a lookup
    join and a filter: texts are neither inspected nor sorted, and may be null or long.
    """
    keyed_df = wrap_rows(docs, leaf=group_key(*config.path()), id=col(id_column))
    joined_df = join_lookup(
        keyed_df, plan.select("leaf", "full_epochs", "last_draw"), "leaf"
    )
    n_epochs = col("full_epochs") + when(
        config.draw() <= col("last_draw"), 1
    ).otherwise(0)
    epochs = F.slice(lit(list(range(config.max_epochs))), 1, n_epochs.cast("int"))
    exploded_df = joined_df.select(
        "row", explode(epochs).alias(epoch_column or "epoch")
    )
    return (
        unwrap_rows(exploded_df, epoch_column)
        if epoch_column
        else unwrap_rows(exploded_df)
    )


def mix_sources(
    docs: DataFrame, config: MixtureConfig, n_tokens: Column, id_column: str = "doc_id"
) -> DataFrame:
    """Run ``plan_mixture`` and ``apply_mixture``, returning each document once per selected epoch.

    Null is treated as a regular branch, and rows with null or duplicate ids are selected or dropped
    together. Texts pass through unchanged. Empty input yields empty output, and an existing
    ``epoch`` column is overwritten.
    """
    return apply_mixture(
        docs, config, plan_mixture(docs, config, n_tokens, id_column), id_column
    )


def _allocate_leaf_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute the budget ``share`` of each ``leaf`` by weighted water-filling from the root down.

    Each sibling gets ``min(capacity, rate * weight)``. With siblings sorted in saturation order,
    each yields a candidate rate by assuming that all earlier siblings are at capacity and the rest
    split the remaining budget. The actual rate is the maximum of these candidates.
    """
    order = ["capacity / weight", "node"]
    totals = with_running_totals(
        _compute_branch_capacities(leaves, config),
        ["parent"],
        order,
        ["capacity", "weight"],
    )
    branches = materialize_to_parquet(
        totals.selectExpr(
            "parent",
            "node",
            "capacity",
            "weight",
            "running_capacity - capacity AS used_up",
            "weight + greatest(total_weight - running_weight, 0) AS open_weight",
        )
    )
    total_budget = F.sum("tokens") if config.budget is None else lit(config.budget)
    shares = materialize_to_parquet(
        leaves.agg(
            group_key().alias("parent"), total_budget.cast("double").alias("share")
        )
    )
    for _ in config.levels:
        siblings = join_lookup(branches, shares, "parent").groupBy("parent")
        rates = materialize_to_parquet(
            siblings.agg(expr("max((share - used_up) / open_weight) AS rate"))
        )
        shares = join_lookup(branches, rates, "parent").selectExpr(
            "node AS parent", "least(capacity, rate * weight) AS share"
        )
    return shares.withColumnRenamed("parent", "leaf")


def _compute_branch_capacities(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each non-root node's token capacity, skipping leaves whose path has a zero weight."""
    names = [col("path")[depth] for depth in range(len(config.levels))]
    ancestry = array(
        *(
            struct(
                group_key(*names[:depth]).alias("parent"),
                group_key(*names[: depth + 1]).alias("node"),
                level.weight_of(names[depth]).alias("weight"),
            )
            for depth, level in enumerate(config.levels)
        )
    )
    return (
        leaves.select("tokens", ancestry.alias("ancestry"))
        .filter("array_min(ancestry.weight) > 0")
        .select("tokens", inline("ancestry"))
        .groupBy("parent", "node", "weight")
        .agg((config.max_epochs * F.sum("tokens")).alias("capacity"))
    )
