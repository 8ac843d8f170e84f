"""Text similarity search using MinHash LSH, splitting oversized buckets to avoid all-pairs comparison."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from firmatlas.functions.evaluation import evaluate_once
from firmatlas.operators import kernels
from firmatlas.operators.joins import skew_safe_join, union_by_name
from firmatlas.session import parallelism
from firmatlas.sources.workspace import Workspace, save, workspace

MIN_SIMILARITY = 0.8
BUCKET_SIZE = 100

# A pair with similarity 0.8 shares a bucket with probability 1 - (1 - 0.8^8)^32 = 0.997.
_BANDS = 32
_HASHES_PER_BAND = 8
_MAX_SPLITS = 4


def extract_trigrams(text_col: str) -> Column:
    """Return the distinct character trigrams of ``text_col``."""
    return array_distinct(regexp_extract_all(text_col, lit("(?=(...))"), 1))


def find_similar_pairs(texts: DataFrame, bucket_size: int = BUCKET_SIZE) -> DataFrame:
    """Return the pairs ``a < b`` of ``texts`` whose trigram sets have a Jaccard ``similarity`` of at least 0.8.

    ``texts`` has a ``text`` column of distinct ASCII strings of at least three characters. Every
    returned pair is verified exactly; about 0.3% of the pairs near 0.8 are missed.

    Common words fill some buckets with unrelated texts. These buckets are split without losing any
    matching pair. When splitting does not reduce the cost, the texts really are similar and are
    compared in tiles across many tasks. No bucket is dropped or truncated.
    """
    spark = texts.sparkSession
    with workspace(spark, "similar") as work:
        assign_buckets = partial(
            kernels.minhash_buckets, bands=_BANDS, hashes_per_band=_HASHES_PER_BAND
        )
        repartitioned = texts.repartition(parallelism(spark), "text")
        members = work.save(
            repartitioned.mapInArrow(assign_buckets, "text string, bucket bigint")
        )
        sizes = (
            members.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
        )
        count_oversized = count_if(col("size") > bucket_size)
        members, num_oversized = work.save_measured(
            skew_safe_join(members, sizes, "bucket", "inner"), count_oversized
        )
        if num_oversized:
            members = _split_oversized_buckets(members, bucket_size, work)

        pairs = _candidate_pairs(members, bucket_size).distinct()
        pairs = pairs.withColumns(
            {"set_a": extract_trigrams("a"), "set_b": extract_trigrams("b")}
        )
        pairs = pairs.withColumn(
            "common", evaluate_once(size(array_intersect("set_a", "set_b")))
        )
        pairs = pairs.selectExpr(
            "a", "b", "common / (size(set_a) + size(set_b) - common) AS similarity"
        )
        return save(pairs.filter(col("similarity") >= MIN_SIMILARITY))


def _rarest_trigrams(texts: DataFrame) -> DataFrame:
    """Return each text's ``slack`` (how many trigrams a match may lack) and ``rare`` trigrams, globally rarest first."""
    occurrences = texts.select(
        "text", explode(extract_trigrams("text")).alias("trigram")
    )
    occurrences = skew_safe_join(
        occurrences, occurrences.groupBy("trigram").count(), "trigram"
    )
    ordered = occurrences.groupBy("text").agg(
        sort_array(collect_list(struct("count", "trigram")))["trigram"].alias("rare")
    )
    # Pad with tokens shared by all texts so that very short texts have enough trigrams for every split.
    padded = concat("rare", lit([f"filler {number}" for number in range(_MAX_SPLITS)]))
    ordered = ordered.withColumn(
        "slack", expr(f"int(size(rare) - ceil({MIN_SIMILARITY} * size(rare)))")
    )
    return ordered.withColumn("rare", F.slice(padded, 1, col("slack") + _MAX_SPLITS))


def _split_oversized_buckets(
    members: DataFrame, bucket_size: int, work: Workspace
) -> DataFrame:
    """Split oversized buckets by prefix filtering on the first, then second, ... trigram that two texts share.

    With trigrams ordered rarest first, the n-th shared trigram of a matching pair is among the first
    ``slack + n`` of each text, so bucketing on those keeps every matching pair together in some bucket.
    """
    is_oversized = col("size") > bucket_size
    finished = [members.filter(~is_oversized)]
    oversized = members.filter(is_oversized)
    prefixes = work.save(_rarest_trigrams(oversized.select("text").distinct()))
    oversized = oversized.withColumn("passed", lit(0))
    for split in range(1, _MAX_SPLITS + 1):
        prefix_positions = skew_safe_join(oversized, prefixes, "text").selectExpr(
            "text",
            "bucket AS parent",
            "size AS parent_size",
            "rare",
            f"explode(sequence(passed + 1, slack + {split})) AS passed",
        )
        children = prefix_positions.selectExpr(
            "text",
            "parent",
            "parent_size",
            "passed",
            "xxhash64(parent, element_at(rare, passed)) AS bucket",
        )
        sizes = children.groupBy("parent", "parent_size", "bucket").agg(
            count("*").alias("size")
        )
        sizes = work.save(sizes.filter("size > 1"))
        costs = sizes.groupBy("parent", "parent_size").agg(
            F.sum(F.pow("size", 2)).alias("comparisons")
        )
        unsplit_buckets = costs.filter("comparisons >= pow(parent_size, 2)").select(
            "parent"
        )

        finished.append(
            skew_safe_join(oversized, unsplit_buckets, {"bucket": "parent"}, "semi")
        )
        child_sizes = skew_safe_join(sizes, unsplit_buckets, "parent", "anti").select(
            "bucket", "size"
        )
        children = skew_safe_join(
            children.drop("parent", "parent_size"), child_sizes, "bucket", "inner"
        )
        children, num_oversized = work.save_measured(children, count_if(is_oversized))
        finished.append(children.filter(~is_oversized))
        oversized = children.filter(is_oversized)
        if not num_oversized:
            break
    return union_by_name([*finished, oversized])


def _candidate_pairs(members: DataFrame, tile_size: int) -> DataFrame:
    """Generate all pairs within each bucket. A bucket of n tiles is salted into n^2 join keys to avoid skew."""
    num_tiles = expr(f"(size + {tile_size - 1}) div {tile_size}")
    tiled = members.select(
        "bucket",
        "text",
        pmod(xxhash64("text"), num_tiles).alias("own"),
        explode(sequence(lit(0), num_tiles - 1)).alias("other"),
    )
    left = tiled.selectExpr("bucket", "own AS row", "other AS col", "text AS a")
    right = tiled.selectExpr("bucket", "other AS row", "own AS col", "text AS b")
    return left.join(right, ["bucket", "row", "col"]).filter("a < b").select("a", "b")
