"""Sample a weighted training mix from a hierarchy of sources using only DataFrame expressions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lag,
    least,
    lit,
    regexp_count,
    sequence,
    sqrt,
    when,
)

from firmatlas.llm.corpus import seeded_fraction, alias_passthrough_columns, steps
from firmatlas.llm.words import WORD_PATTERN
from firmatlas.operators.joins import skew_safe_join
from firmatlas.sources.workspace import Workspace, save

WILDCARD = "*"
LEVELS = ("domain", "lang", "source")
_ADDED_COLUMNS = ("domain", "n_tokens", "epoch", "draw")


@dataclass(frozen=True)
class MixConfig:
    """Target size and composition of a training mix.

    ``domains`` maps each domain to a regex that must match the full source name; the first match
    wins, and unmatched sources go to ``other_domain``. ``weights`` maps a path such as
    ``("web",)``, ``("web", "en")`` or ``(WILDCARD, "en", "news")`` to that node's weight relative to its
    siblings. The first matching path wins, the default weight is 1, and a weight of 0 excludes the node.
    The token budget is ``tokens`` if set, otherwise the fraction ``share`` of the corpus. Each document
    appears at most ``max_epochs`` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    other_domain: str = "web"
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(
                [
                    self.share,
                    self.tokens or 0,
                    self.max_epochs - 1,
                    *self.weights.values(),
                ]
            )
            < 0
        ):
            raise ValueError(
                "weights and sizes must not be negative, and max_epochs is at least 1"
            )

    def leaf(self) -> list[Column]:
        """Return the domain, language and source columns. A null language or source becomes an empty string."""
        lang, source = (
            coalesce(col(name).cast("string"), lit("")) for name in LEVELS[1:]
        )
        domain_cases = (
            when(source.rlike(rf"\A(?:{pattern})\z"), name)
            for name, pattern in self.domains.items()
        )
        return [
            coalesce(*domain_cases, lit(self.other_domain)).alias("domain"),
            lang.alias("lang"),
            source.alias("source"),
        ]

    def weight(self, depth: int) -> Column:
        """Return the weight of the node identified by the first ``depth`` levels."""

        def matches_path(path: tuple[str, ...]) -> Column:
            return reduce(
                and_,
                (
                    col(level) == name
                    for level, name in zip(LEVELS, path)
                    if name != WILDCARD
                ),
                lit(True),
            )

        weight_cases = (
            when(matches_path(path), float(weight))
            for path, weight in self.weights.items()
            if len(path) == depth
        )
        return coalesce(*weight_cases, lit(1.0))


def word_count() -> Column:
    return coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))


def _allocate_budget(
    children: DataFrame, parent_cols: list[str], child_col: str
) -> DataFrame:
    """Split each parent's ``budget`` by ``weight`` into an integer token ``quota`` per child, capped at ``capacity``.

    Uses weighted water-filling: each child gets ``min(capacity, level * weight)``. With children sorted
    by capacity / weight, the level that exhausts the budget is the maximum of the levels obtained by
    filling the first k children to capacity, so it can be found in a single pass.
    """
    parent_window = Window.partitionBy(*parent_cols or [lit(0)])
    asc_window = parent_window.orderBy(col("capacity") / col("weight"), child_col)
    # Spark recomputes an unbounded-following frame for every row, so compute the suffix sum in reverse order.
    desc_window = parent_window.orderBy(
        desc(col("capacity") / col("weight")), desc(child_col)
    )
    prefix_window, suffix_window = (
        window.rowsBetween(Window.unboundedPreceding, 0)
        for window in (asc_window, desc_window)
    )
    remaining_budget = (
        col("budget") - F.sum("capacity").over(prefix_window) + col("capacity")
    )
    children = children.withColumn(
        "level", remaining_budget / F.sum("weight").over(suffix_window)
    )
    children = children.withColumn(
        "share", least("capacity", F.max("level").over(parent_window) * col("weight"))
    )
    # Rounding the running total makes the quotas add up to the budget exactly.
    children = children.withColumn(
        "reached", F.round(F.sum("share").over(prefix_window)).cast("long")
    )
    return children.select(
        *parent_cols,
        child_col,
        (col("reached") - lag("reached", 1, 0).over(asc_window)).alias("quota"),
    )


def compute_leaf_quotas(leaves: DataFrame, recipe: MixConfig) -> DataFrame:
    """Add a token ``quota`` to each row of domain, language, source and ``available`` tokens.

    A node's capacity is the total capacity of its leaves. A leaf's shortfall is therefore redistributed
    to its siblings first, and to its parent's siblings only once those are exhausted. If the
    whole tree is exhausted, the mix is smaller than requested.
    """
    token_budget = recipe.tokens
    if token_budget is None:
        token_budget = round(
            recipe.share * (leaves.agg(F.sum("available")).first()[0] or 0)
        )
    eligible_leaves = leaves.filter(
        reduce(and_, (recipe.weight(depth) > 0 for depth in range(1, len(LEVELS) + 1)))
    )
    quotas = None
    for depth, child_col in enumerate(LEVELS, 1):
        parent_cols = list(LEVELS[: depth - 1])
        nodes = eligible_leaves.groupBy(*parent_cols, child_col).agg(
            (F.sum("available") * recipe.max_epochs).alias("capacity")
        )
        nodes = nodes.withColumn("weight", recipe.weight(depth))
        if quotas is None:
            nodes = nodes.withColumn("budget", lit(token_budget).cast("long"))
        else:
            nodes = nodes.join(quotas.withColumnRenamed("quota", "budget"), parent_cols)
        quotas = _allocate_budget(nodes, parent_cols, child_col)
    return leaves.join(quotas, list(LEVELS), "left").fillna({"quota": 0})


def _epoch_sort_key(recipe: MixConfig, epoch_col: str) -> Column:
    """Return the seeded random key that orders a leaf's documents within an epoch."""
    return seeded_fraction(recipe.seed, col(epoch_col).cast("long"), "doc_id")


def _compute_epoch_cutoffs(
    doc_sizes: DataFrame, leaves: DataFrame, recipe: MixConfig, workspace: Workspace
) -> DataFrame:
    """Return each leaf's number of full epochs (``whole``) and the inclusive draw cutoff for its partial epoch (``last``).

    To avoid a full sort, a leaf's n documents are bucketed into sqrt(n) bins by ``draw``. A running total
    over the bins locates the one where the quota is reached, and only that bin is sorted.
    """
    leaves = workspace.save(
        leaves.selectExpr(
            "*", "quota DIV available AS whole", "quota % available AS rest"
        )
    )
    candidates = skew_safe_join(
        doc_sizes, leaves.filter("rest > 0"), LEVELS, "inner"
    ).withColumn("draw", _epoch_sort_key(recipe, "whole"))
    candidates = candidates.withColumn(
        "bin", floor(col("draw") * ceil(sqrt("documents")))
    )

    def find_cutoff(df: DataFrame, order_col: str) -> DataFrame:
        totals = df.groupBy(*LEVELS, order_col).agg(
            F.sum("n_tokens").alias("tokens"), F.max("rest").alias("rest")
        )
        preceding_tokens = F.sum("tokens").over(
            Window.partitionBy(*LEVELS).orderBy(order_col)
        ) - col("tokens")
        return (
            totals.withColumn("rest", col("rest") - preceding_tokens)
            .filter("rest > 0 AND rest <= tokens")
            .drop("tokens")
        )

    cutoff_bin_docs = skew_safe_join(
        candidates.drop("rest"),
        workspace.save(find_cutoff(candidates, "bin")),
        [*LEVELS, "bin"],
        "inner",
    )
    cutoffs = find_cutoff(cutoff_bin_docs, "draw").select(
        *LEVELS, col("draw").alias("last")
    )
    return (
        leaves.filter("quota > 0")
        .join(cutoffs, list(LEVELS), "left")
        .select(*LEVELS, "whole", "last")
    )


def mix_sources(
    docs: DataFrame, recipe: MixConfig, tokens: Column | None = None
) -> DataFrame:
    """Sample ``docs``, returning one row per document and zero-based ``epoch`` with ``domain``, ``n_tokens`` and ``draw``.

    Each leaf is sampled in epochs, each in a new seeded order, until its quota is reached. Documents are
    never split, so a leaf exceeds its quota by less than one document. ``draw`` is the sort key for that
    order, from 0 to 1; sorting by it interleaves the sources. ``tokens`` is the token count expression
    and defaults to the word count. Texts are only shuffled if there are too many leaves to broadcast.

    Documents with no tokens, such as null texts, are dropped. A null language or source forms its
    own node. Rows with the same id and leaf are included or excluded together. Other columns pass
    through unless their names collide with the four added columns. Empty input produces empty output.
    """
    aliased_cols, restored_cols = alias_passthrough_columns(docs, _ADDED_COLUMNS)
    tokens = (word_count() if tokens is None else tokens).cast("long").alias("n_tokens")
    labeled_docs = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), *recipe.leaf(), tokens, *aliased_cols
    )
    with steps(docs.sparkSession, "mixing") as workspace:
        doc_sizes = workspace.save(
            labeled_docs.select("doc_id", *LEVELS, "n_tokens")
        ).filter("n_tokens > 0")
        leaves = doc_sizes.groupBy(*LEVELS).agg(
            F.sum("n_tokens").alias("available"), count("*").alias("documents")
        )
        cutoffs = save(
            _compute_epoch_cutoffs(
                doc_sizes,
                compute_leaf_quotas(workspace.save(leaves), recipe),
                recipe,
                workspace,
            )
        )
    num_epochs = col("whole") + coalesce(
        _epoch_sort_key(recipe, "whole") <= col("last"), lit(False)
    ).cast("long")
    # Check n_tokens here rather than in a filter, which would recompute the word count for every text.
    epochs = when(
        (num_epochs > 0) & (col("n_tokens") > 0),
        sequence(lit(0), (num_epochs - 1).cast("int")),
    )
    sampled_docs = skew_safe_join(labeled_docs, cutoffs, LEVELS, "inner").withColumn(
        "epoch", explode(epochs)
    )
    return sampled_docs.select(
        *restored_cols,
        "domain",
        "n_tokens",
        "epoch",
        _epoch_sort_key(recipe, "epoch").alias("draw"),
    )
