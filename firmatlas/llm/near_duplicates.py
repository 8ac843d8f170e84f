"""Near-duplicate document detection based on the Jaccard similarity of word shingles.

1. Sketch every document. Documents with identical shingle sets collapse into one *node*.
2. Bucket the nodes by LSH band and merge overlapping buckets into *candidate groups* (``crowd``).
3. Split each candidate group into blocks of bounded size. Within a block, a task estimates the
   similarity of pairs that share a band and are not yet connected, then verifies likely matches
   on their full sets. It emits a spanning forest rather than all pairs. This resolves most groups.
4. In multi-block groups, skip comparisons within the largest component found so far. Compare the
   other nodes against every block, unless they have too many unique shingles to match anything.

The cost is therefore linear for any number of copies of one text, and for documents that only
share a passage. Bucket sizes are not capped: every pair that shares a band is resolved by some task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from firmatlas.llm.arrays import (
    GOLDEN_RATIO_64,
    column,
    mix,
    sizes_to_offsets,
    sizes_to_run_ids,
    ranges,
    run_start_mask,
    slice_text_batches,
)
from firmatlas.llm.corpus import deduplicate_by_id, steps, select_texts
from firmatlas.llm.linking import find_connected_components, add_component
from firmatlas.llm.setsketch import SetSketch
from firmatlas.llm.words import TokenizedTexts, pad_sequences, hash_windows
from firmatlas.operators.joins import skew_safe_join, union_by_name
from firmatlas.session import parallelism
from firmatlas.sources.workspace import Workspace, save

# A true match is pruned before verification with probability below exp(-16), about one in nine million.
_MAX_UNCERTAINTY = 16.0
# Fixed overhead added to each node's shingle count, so that blocks are bounded in rows as well as bytes.
_NODE_WEIGHT = 1024
# One in this many nodes is replicated to a second block, which connects the blocks of a large component.
_VISITOR_RATE = 8
# Block size multiplier for the cross-block pass, where each block is replicated to every partner block.
_BLOCKS_PER_CALL = 4


@dataclass(frozen=True)
class Matcher:
    """Executor-side shingling, sketching and pair verification."""

    shingle_words: int
    percent: int
    sketch: SetSketch

    def shingle_sets(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes, concatenated, and the count per text."""
        words = TokenizedTexts.of(texts, lower=True)
        hashes, starts = pad_sequences(
            words.hashes(), words.counts, 0, self.shingle_words - 1
        )
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        shingles = hash_windows(hashes, ranges(starts, counts), self.shingle_words)
        row_indices = sizes_to_run_ids(counts)
        offsets = sizes_to_offsets(counts).tolist()
        for start, end in zip(offsets, offsets[1:]):
            shingles[start:end].sort()
        distinct_mask = run_start_mask(shingles, row_indices)
        return shingles[distinct_mask], np.bincount(
            row_indices[distinct_mask], minlength=len(counts)
        )

    def sketches(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingles, sizes = self.shingle_sets(batch["text"])
            digests = np.zeros((2, len(sizes)), np.uint64)
            for digest, hashes in zip(
                digests, (shingles, mix(shingles + GOLDEN_RATIO_64))
            ):
                np.add.at(digest, sizes_to_run_ids(sizes), hashes)
            band_keys = self.sketch.band_keys(self.sketch.registers(shingles, sizes))
            buckets = pa.FixedSizeListArray.from_arrays(
                band_keys.ravel(), self.sketch.bands
            ).cast(pa.list_(pa.int64()))
            columns = [batch["doc_id"], sizes, *digests.view(np.int64), buckets]
            yield pa.record_batch(
                columns, ["doc_id", "n_shingles", "digest_a", "digest_b", "buckets"]
            )

    def shingle_holders(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each ``shingle`` per candidate group and batch slice, with its ``node`` (null if shared)."""
        for batch in slice_text_batches(batches):
            shingles, sizes = self.shingle_sets(batch["text"])
            row_indices = sizes_to_run_ids(sizes)
            salted_shingles = (
                shingles ^ mix(column(batch, "crowd").view(np.uint64))[row_indices]
            )
            keys, first_indices, counts = np.unique(
                salted_shingles, return_index=True, return_counts=True
            )
            owner_cols = [
                pa.array(
                    column(batch, name)[row_indices[first_indices]], mask=counts > 1
                )
                for name in ("crowd", "node")
            ]
            yield pa.record_batch(
                [keys.view(np.int64), *owner_cols], ["shingle", "crowd", "node"]
            )

    def links(self, block: pa.Table) -> pa.Table:
        """Return verified edges ``(a, b)`` that form a spanning forest over the block's components."""
        shingles, sizes = self.shingle_sets(block["text"])
        registers = self.sketch.registers(shingles, sizes)
        band_keys = self.sketch.band_keys(registers)
        offsets = sizes_to_offsets(sizes)
        unique_shingles, codes = np.unique(shingles, return_inverse=True)
        in_current_set = np.zeros(len(unique_shingles), bool)
        components = column(block, "component").copy()
        edges = []
        for i, size in enumerate(sizes):
            candidates = i + 1 + np.flatnonzero(components[i + 1 :] != components[i])
            candidates = candidates[(band_keys[candidates] == band_keys[i]).any(axis=1)]
            if len(candidates):
                _, uncertainty = self.sketch.compare(
                    registers[i],
                    registers[candidates],
                    size,
                    sizes[candidates],
                    self.percent / 100,
                )
                candidates = candidates[uncertainty <= _MAX_UNCERTAINTY]
            if len(candidates):
                current_codes = codes[offsets[i] : offsets[i + 1]]
                in_current_set[current_codes] = True
                hits = in_current_set[
                    codes[ranges(offsets[candidates], sizes[candidates])]
                ]
                in_current_set[current_codes] = False
                overlap = np.add.reduceat(
                    hits, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
                )
                matched = np.unique(
                    components[
                        candidates[
                            100 * overlap
                            >= self.percent * (size + sizes[candidates] - overlap)
                        ]
                    ]
                )
                edges += [(components[i], component) for component in matched]
                components[np.isin(components, matched)] = components[i]
        a, b = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 75,
    sketch: SetSketch = SetSketch(),
    block_shingles: int = 200_000,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Shingles are the distinct n-grams of ``shingle_words`` words, with A-Z lower-cased; a shorter
    text is a single shingle. Two documents are linked if their Jaccard similarity is at least
    ``percent`` percent. ``component_id`` is the smallest id in the connected component, and that
    document is marked ``kept``. ``block_shingles`` controls task size and does not affect the result.

    Null or wordless texts have no shingles and match nothing. Long texts are not truncated. Rows
    are deduplicated by id, keeping the greatest text. Other columns are ignored, and empty input
    produces empty output.
    """
    matcher = Matcher(shingle_words, percent, sketch)
    texts = select_texts(docs)
    with steps(docs.sparkSession, "near-duplicates") as work:
        texts = deduplicate_by_id(texts, work)
        schema = "doc_id long, n_shingles long, digest_a long, digest_b long, buckets array<long>"
        sketches = work.save(texts.mapInArrow(matcher.sketches, schema))
        fingerprint_cols = ["n_shingles", "digest_a", "digest_b"]
        nodes = sketches.filter("n_shingles > 0").groupBy(*fingerprint_cols)
        nodes = work.save(
            nodes.agg(F.min("doc_id").alias("node"), first("buckets").alias("buckets"))
        )

        members = _build_candidate_groups(nodes, work)
        members = work.save(skew_safe_join(members, texts, {"node": "doc_id"}, "inner"))
        groups = members.groupBy("crowd").agg(
            _num_blocks(F.sum("weight"), block_shingles).alias("blocks")
        )
        groups, total_blocks = work.save_measured(groups, F.sum("blocks"))
        edges = work.save(
            _find_edges_within_blocks(members, groups, total_blocks or 0, matcher)
        )
        components = find_connected_components(edges, work)

        multi_block_members = skew_safe_join(
            members, groups.filter("blocks > 1").select("crowd"), "crowd", "semi"
        )
        cross_edges = _find_edges_across_blocks(
            add_component(multi_block_members, components),
            matcher,
            block_shingles,
            work,
        )
        cross_edges, num_cross_edges = work.save_measured(cross_edges, count("*"))
        if num_cross_edges:
            components = find_connected_components(
                union_by_name([edges, cross_edges]), work
            )

        labeled = skew_safe_join(
            sketches.drop("buckets"), nodes.drop("buckets"), fingerprint_cols
        )
        labeled = add_component(
            labeled.withColumn("node", coalesce("node", "doc_id")), components
        )
        return save(
            labeled.selectExpr(
                "doc_id",
                "n_shingles",
                "component AS component_id",
                "doc_id = component AS kept",
            )
        )


def _num_blocks(weight: Column, block_weight: int) -> Column:
    return greatest(ceil(weight / block_weight), lit(1))


def _build_candidate_groups(nodes: DataFrame, work: Workspace) -> DataFrame:
    """Return ``(crowd, node, weight)`` rows such that nodes sharing a bucket also share a candidate group.

    A bucket's leader is its smallest node. The bucket is assigned to the group of the smallest
    leader among all buckets containing that node. This merges the many buckets of one duplicate
    cluster, so its texts are shuffled once, without chaining random collisions into one giant group.
    """
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    leaders = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    node_leaders = skew_safe_join(
        entries, leaders.filter("leader != last").drop("last"), "bucket", "inner"
    )
    node_leaders = work.save(node_leaders.select("leader", "node").distinct())
    groups = node_leaders.groupBy("node").agg(F.min("leader").alias("crowd"))
    members = (
        skew_safe_join(node_leaders, groups, {"leader": "node"}, "inner")
        .select("crowd", "node")
        .distinct()
    )
    weights = nodes.select(
        "node", "n_shingles", (col("n_shingles") + _NODE_WEIGHT).alias("weight")
    )
    return skew_safe_join(members, weights, "node", "inner")


def _find_edges_within_blocks(
    members: DataFrame, groups: DataFrame, total_blocks: int, matcher: Matcher
) -> DataFrame:
    """Find edges within each block. Most groups are tiny, so several share a UDF call; unrelated nodes share no band."""
    num_calls = max(total_blocks // 16, 4 * parallelism(members.sparkSession))
    primary_block, secondary_block = (
        pmod(xxhash64(lit(salt), "node"), "blocks") for salt in ("home", "away")
    )
    is_replicated = pmod(xxhash64("node"), lit(_VISITOR_RATE)) == 0
    block_ids = array_distinct(
        array(
            primary_block, when(is_replicated, secondary_block).otherwise(primary_block)
        )
    )
    assigned = skew_safe_join(members, groups, "crowd", "inner").withColumn(
        "block", explode(block_ids)
    )
    call_key = when(
        col("blocks") == 1, pmod(xxhash64("crowd"), lit(num_calls))
    ).otherwise(xxhash64("crowd", "block"))
    assigned = assigned.select(
        call_key.alias("call"), col("node").alias("component"), "text"
    )
    return assigned.groupBy("call").applyInArrow(
        lambda block: matcher.links(block), "a long, b long"
    )


def _find_edges_across_blocks(
    members: DataFrame, matcher: Matcher, block_shingles: int, work: Workspace
) -> DataFrame:
    """Find the edges that the first pass missed between components of multi-block candidate groups."""
    members = work.save(members)
    component_weights = members.groupBy("crowd", "component").agg(
        F.sum("weight").alias("weight")
    )
    largest_components = component_weights.groupBy("crowd").agg(
        F.max(struct("weight", "component"))["component"].alias("core"), count("*")
    )
    members = skew_safe_join(
        members,
        work.save(largest_components.filter("`count(1)` > 1").select("crowd", "core")),
        "crowd",
        "inner",
    )
    members = work.save(
        _drop_unmatchable_nodes(members, matcher).withColumn(
            "outside", expr("component != core")
        )
    )

    block_weight = _BLOCKS_PER_CALL * block_shingles
    outer_weight, inner_weight = (
        F.sum(when(col("outside") == is_outside, col("weight")))
        for is_outside in (True, False)
    )
    block_counts = members.groupBy("crowd").agg(
        ceil(outer_weight / block_weight).alias("outer"),
        _num_blocks(inner_weight, block_weight).alias("inner"),
    )
    # Outer blocks (outside the largest component) come first and pair with all others; inner-inner pairs are skipped.
    node_hash = xxhash64("node")
    block_id = when(col("outside"), pmod(node_hash, "outer")).otherwise(
        col("outer") + pmod(node_hash, "inner")
    )
    num_partners = when(col("outside"), col("outer") + col("inner")).otherwise(
        col("outer")
    )
    assigned = skew_safe_join(
        members, block_counts.filter("outer > 0"), "crowd", "inner"
    ).withColumn("block", block_id)
    assigned = assigned.withColumn(
        "partner", explode(sequence(lit(0), num_partners - 1))
    ).filter("partner != block")
    pair_cols = [
        least("block", "partner").alias("first"),
        greatest("block", "partner").alias("second"),
    ]
    block_pairs = assigned.select("crowd", *pair_cols, "component", "text").groupBy(
        "crowd", "first", "second"
    )
    return block_pairs.applyInArrow(
        lambda block: matcher.links(block), "a long, b long"
    )


def _drop_unmatchable_nodes(members: DataFrame, matcher: Matcher) -> DataFrame:
    """Drop nodes with too many unique shingles to reach the threshold with any node in their candidate group."""
    shingle_owners = members.select("crowd", "node", "text").sortWithinPartitions(
        "crowd"
    )
    shingle_owners = shingle_owners.mapInArrow(
        matcher.shingle_holders, "shingle long, crowd long, node long"
    )
    shingle_stats = shingle_owners.groupBy("shingle").agg(
        F.min("crowd").alias("crowd"), F.min("node").alias("node"), count("*")
    )
    unique_counts = (
        shingle_stats.filter("`count(1)` = 1 AND node IS NOT NULL")
        .groupBy("crowd", "node")
        .agg(count("*").alias("own"))
    )
    num_shared = col("n_shingles") - coalesce("own", lit(0))
    return skew_safe_join(members, unique_counts, ["crowd", "node"]).filter(
        100 * num_shared >= matcher.percent * col("n_shingles")
    )
