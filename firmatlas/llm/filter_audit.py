"""Measure what each document filter removes under every permutation of the filters.

The filters a document fails are encoded as a bitmask. The corpus is therefore scanned once and
aggregated into counts per part and mask (a *cell*). All permutations are then evaluated on the cells alone.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    factorial,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    struct,
    unhex,
    when,
)

from firmatlas.llm.corpus import quoted, steps, select_texts
from firmatlas.llm.words import WORD_PATTERN
from firmatlas.sources.workspace import Workspace, save

# n filters have n! permutations of n steps each: 35,280 rows per part at this limit.
MAX_FILTERS = 7

# A predicate on a text and its array of words that is true if the document fails the filter.
Rule = Callable[[Column, Column], Column]
# Sentinel for exact deduplication, the only cross-document rule: fails if a smaller id has identical text.
COPY = "copy"

HEURISTICS: Mapping[str, Rule | str] = {
    "A": lambda text, words: size(words) < 50,
    "B": lambda text, words: 100 * size(array_distinct(words)).cast("long")
    < 65 * size(words).cast("long"),
    "C": lambda text, words: 20 * regexp_count(text, lit("[A-Z]")).cast("long")
    > length(text),
    "D": lambda text, words: text.rlike("[#$%&*|]"),
    "E": COPY,
}

# Each step metric is a (field to sum, cell predicate) pair. ``applied`` is the bitmask of the earlier filters.
_REMOVED_AT_STEP_SQL = "cell.mask & (applied | bit) = bit"
_METRICS = {
    "kept": ("documents", "cell.mask & (applied | bit) = 0"),
    "removed": ("documents", _REMOVED_AT_STEP_SQL),
    "redundant": ("documents", "cell.mask & bit != 0 AND cell.mask & applied != 0"),
    "unique_fails": ("documents", "cell.mask = bit"),
    "good_lost": ("good", _REMOVED_AT_STEP_SQL),
    "toxic_lost": ("toxic", _REMOVED_AT_STEP_SQL),
}
_STEP_METRICS_SQL = ", ".join(
    f"aggregate(cells, 0L, (total, cell) -> total + if({condition}, cell.{count_field}, 0L))"
    for count_field, condition in _METRICS.values()
)

# Recursion level n holds every sequence of n distinct filters, with the metrics of its last step.
# LIMIT ALL disables Spark's default row limit for recursive CTEs, which a few thousand parts would reach.
_PREFIXES_SQL = f"""
    WITH RECURSIVE prefixes (part, prefix, applied, {", ".join(_METRICS)}) AS (
        SELECT part, '', 0, {", ".join(["0L"] * len(_METRICS))} FROM {{parts}}
        UNION ALL
        SELECT part, concat(prefix, letter), applied | bit, {_STEP_METRICS_SQL}
        FROM prefixes JOIN {{parts}} USING (part)
        LATERAL VIEW inline(filters) AS letter, bit
        WHERE applied & bit = 0
    )
    SELECT * FROM prefixes LIMIT ALL
"""


def count_by_failure_mask(
    docs_df: DataFrame,
    labels_df: DataFrame,
    filters: Mapping[str, Rule | str],
    part: str,
    ws: Workspace,
) -> DataFrame:
    """Count all ``documents``, and those labelled ``good`` or ``toxic``, per ``part`` and failed-filter ``mask``."""
    bit_rules = [(1 << index, rule) for index, rule in enumerate(filters.values())]
    df = select_texts(
        docs_df, coalesce(quoted(part).cast("string"), lit("")).alias("part")
    )
    df = df.withColumn("words", regexp_extract_all("text", lit(WORD_PATTERN), 0))
    flags = (
        when(rule(col("text"), col("words")), bit).otherwise(0)
        for bit, rule in bit_rules
        if rule != COPY
    )
    mask = reduce(add, flags, lit(0))
    digest = unhex(sha2("text", 256))
    df = df.select("doc_id", "part", mask.alias("mask"), digest.alias("digest"))

    if duplicate_bits := sum(bit for bit, rule in bit_rules if rule == COPY):
        df = ws.save(df)
        # Include the id in the join key to avoid skew: duplicates of a text would otherwise land in one task.
        canonical_df = df.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"), lit(0).alias("as_copy")
        )
        df = df.join(canonical_df, ["doc_id", "digest"], "left")
        df = df.withColumn(
            "mask", col("mask") + coalesce("as_copy", lit(duplicate_bits))
        )

    doc_labels_df = labels_df.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(
        bool_or(col("quality") == 1).alias("good"),
        bool_or(col("toxic") == 1).alias("toxic"),
    )
    return (
        df.join(doc_labels_df, "doc_id", "left")
        .groupBy("part", "mask")
        .agg(
            count("*").alias("documents"),
            count_if("good").alias("good"),
            count_if("toxic").alias("toxic"),
        )
    )


def compute_prefix_metrics(cells: DataFrame, letters: str, ws: Workspace) -> DataFrame:
    """Compute the last step's metrics for each part and each ``prefix`` of a permutation of ``letters``."""
    filters = (
        struct(lit(letter).alias("letter"), lit(1 << index).alias("bit"))
        for index, letter in enumerate(letters)
    )
    # The collected list is bounded: a part has at most 2 ** MAX_FILTERS cells.
    parts = cells.groupBy("part").agg(
        collect_list(struct("mask", "documents", "good", "toxic")).alias("cells")
    )
    parts = ws.save(parts).withColumn("filters", array(*filters))
    return (
        ws.save(cells.sparkSession.sql(_PREFIXES_SQL, parts=parts))
        .filter("prefix != ''")
        .drop("applied")
    )


def audit_filters(
    docs_df: DataFrame,
    labels_df: DataFrame,
    filters: Mapping[str, Rule | str] = HEURISTICS,
    part: str = "source",
) -> DataFrame:
    """Return filter metrics, including zeros, per value of the ``part`` column, ``filter_order`` and 1-based ``step``.

    ``filters`` are keyed by single letters. Each row counts the part's documents that are ``kept``
    after the step, ``removed`` by it, ``redundant`` (fail its filter but were removed earlier) and
    ``unique_fails`` (fail only its filter). ``good_lost`` and ``toxic_lost`` count the removed documents
    with ``quality`` or ``toxic`` equal to 1 in ``labels_df``. ``shapley`` is the number of documents the
    step's filter removes summed over all permutations, which is n! times its Shapley value.

    Null texts and parts are treated as empty strings. A document passes a rule that evaluates to null.
    Texts are never truncated. Duplicate rows are all counted, and rows that tie for a text's smallest id
    all pass deduplication. Rows with a null id are dropped, and a document has a label if any of its
    label rows sets it. Other columns are ignored, and empty input produces an empty result.
    """
    letters = "".join(filters)
    if not 1 <= len(filters) <= MAX_FILTERS or any(
        len(letter) != 1 for letter in filters
    ):
        raise ValueError(
            f"an audit takes from 1 to {MAX_FILTERS} filters, each named by one letter"
        )
    with steps(docs_df.sparkSession, "filter-audit") as ws:
        prefixes = compute_prefix_metrics(
            count_by_failure_mask(docs_df, labels_df, filters, part, ws), letters, ws
        )
        prefixes = prefixes.selectExpr(
            "*", "length(prefix) AS step", "right(prefix, 1) AS letter"
        )
        num_suffixes = factorial(len(letters) - col("step"))
        shapley_df = prefixes.groupBy("part", "letter").agg(
            F.sum(col("removed") * num_suffixes).alias("shapley")
        )
        permutations_df = prefixes.filter(col("step") == len(letters)).selectExpr(
            "part",
            "prefix AS filter_order",
            "explode(transform(sequence(1, step), n -> left(prefix, n))) AS prefix",
        )
        report_df = permutations_df.join(
            prefixes.join(shapley_df, ["part", "letter"]), ["part", "prefix"]
        )
        return save(
            report_df.select("part", "filter_order", "step", *_METRICS, "shapley")
        )
