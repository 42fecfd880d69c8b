"""Near-duplicate clustering with a MinHash LSH forest (Bawa et al., "LSH Forest", 2005).

1. Texts with identical shingle sets are collapsed into one node.
2. Each tree sorts the nodes by a slice of their signatures. Neighbours by longest common prefix are
   candidate pairs, and each connected component of candidates is a neighbourhood. In regions too
   dense for the neighbour window, prefix filtering on the rarest shingles connects all possible matches.
3. Within a neighbourhood, similarity is verified on the full shingle sets, with no false negatives.
   Large neighbourhoods are partitioned into blocks, and the most central text (the hub) is replicated
   to each. Only texts left unconnected to the hub are also compared against the other blocks.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.lsh_forest import LSHForest
from salesmart.llm.rows import doc_id_from_key, document_key, pack_rows, unpack_rows
from salesmart.operators.graphs import connected_components
from salesmart.operators.joins import lookup_join
from salesmart.sinks.workspace import ScratchSpace, limit_output_files, stash

# Approximate maximum texts per block. Texts longer than _SHINGLES_PER_TEXT count proportionally more.
BLOCK_TEXTS = 256
_SHINGLES_PER_TEXT = 2048
# Keep partitions large: neighbours across a partition boundary are not compared in that tree.
_ENTRIES_PER_TASK = 2**18
# Approximate size of a row with a signature or text, relative to a narrow row.
_ROW_WEIGHT = 16


def near_duplicate_groups(
    documents: DataFrame,
    forest: LSHForest = LSHForest(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for every row.

    Each text is represented by its set of word shingles, with A to Z lower-cased. Two documents match
    if their Jaccard similarity is at least the forest's threshold. ``component_id`` is the smallest id
    in the connected component, and that document is kept. Null texts and texts without words match
    nothing. Null ids sort last, and duplicate rows get the same result.
    """
    return _find_group_representatives(documents, forest, block_texts).select(
        doc_id_from_key(F.col("key")).alias("doc_id"),
        "n_shingles",
        doc_id_from_key(F.col("first")).alias("component_id"),
        F.expr("key = first AS kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, forest: LSHForest = LSHForest()
) -> DataFrame:
    """Keep one row per ``near_duplicate_groups`` group, even if the kept document has duplicate rows."""
    representatives = _find_group_representatives(
        documents, forest, BLOCK_TEXTS
    ).filter("key = first")
    return unpack_rows(
        pack_rows(documents, document_key())
        .join(representatives, "key", "left_semi")
        .dropDuplicates(["key"])
    )


def _find_group_representatives(
    documents: DataFrame, forest: LSHForest, block_texts: int
) -> DataFrame:
    """Return ``(key, n_shingles, first)`` for every row, where ``first`` is the smallest key in its group."""
    texts = documents.select(document_key(), "text")
    signature_schema = "key struct<id: long, variant: int>, n_shingles long, digest binary, labels binary, sketch binary"
    with ScratchSpace(documents.sparkSession) as scratch:
        signatures = scratch.stash(texts.mapInArrow(forest.sign, signature_schema))
        row_count = signatures.count()

        def materialize(df: DataFrame) -> DataFrame:
            return scratch.stash(limit_output_files(df, row_count * _ROW_WEIGHT))

        signature_aggs = [
            F.first(name).alias(name) for name in ("n_shingles", "labels", "sketch")
        ]
        distinct_sets = (
            signatures.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("key").alias("key"), *signature_aggs)
        )
        nodes = materialize(
            distinct_sets.withColumn("node", F.monotonically_increasing_id())
        )

        edges = scratch.stash(_candidate_edges(nodes, row_count, forest))
        dense_nodes = materialize(_find_dense_nodes(nodes, forest))
        if not dense_nodes.isEmpty():
            edges = edges.union(
                materialize(
                    _prefix_filter_edges(
                        texts.join(dense_nodes, "key").dropDuplicates(["key"]),
                        forest,
                        scratch,
                    )
                )
            )
        members = materialize(
            _assign_neighbourhoods(nodes, edges, block_texts, scratch)
        )
        members = materialize(
            texts.join(_with_blocks_and_hubs(members), "key").dropDuplicates(["key"])
        )
        components = connected_components(
            _compute_exact_edges(members, forest, scratch), scratch
        )

        node_components = nodes.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
        representatives = lookup_join(
            node_components,
            node_components.groupBy("component").agg(F.min("key").alias("first")),
            ["component"],
        )
        result = lookup_join(
            signatures, representatives.select("digest", "first"), ["digest"]
        )
        return stash(
            result.selectExpr("key", "n_shingles", "coalesce(first, key) AS first")
        )


def _candidate_edges(nodes: DataFrame, row_count: int, forest: LSHForest) -> DataFrame:
    paths = F.array(
        *(
            F.substring("labels", tree * forest.depth + 1, forest.depth)
            for tree in range(forest.trees)
        )
    )
    entries = nodes.select(F.posexplode(paths).alias("tree", "path"), "sketch", "node")
    # Break ties on path differently in each tree.
    sort_keys = ["tree", "path", F.xxhash64("tree", "sketch")]
    num_partitions = max(1, math.ceil(row_count * forest.trees / _ENTRIES_PER_TASK))
    sorted_entries = entries.repartitionByRange(
        num_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    return sorted_entries.mapInArrow(forest.walk, "a long, b long, depth long")


def _find_dense_nodes(nodes: DataFrame, forest: LSHForest) -> DataFrame:
    """Return the nodes whose minimum-depth region, in any tree, is too large for the neighbour window."""
    prefixes = [
        F.substring("labels", tree * forest.depth + 1, forest.min_depth)
        for tree in range(forest.trees)
    ]
    entries = nodes.select(
        "node", F.posexplode(F.array(*prefixes)).alias("tree", "region")
    )
    dense_regions = (
        entries.groupBy("tree", "region")
        .count()
        .filter(F.col("count") > forest.neighbours + 1)
    )
    dense_entries = lookup_join(entries, dense_regions, ["tree", "region"], "left_semi")
    return nodes.select("node", "key").join(dense_entries, "node", "left_semi")


def _prefix_filter_edges(
    dense_nodes: DataFrame, forest: LSHForest, scratch: ScratchSpace
) -> DataFrame:
    """Return edges ``(a, b, depth)`` connecting all matching ``(node, text)`` rows, without enumerating pairs.

    With shingles ordered from rare to common, the overlap of two sets is at most the shingles
    ``remaining`` from their first shared one. This gives ``reach``, the maximum size of a matching set
    (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). At that shingle, the
    smaller set of a matching pair has ``n_shingles <= reach``. Each shingle connects the sets that meet
    this condition and the larger sets they could match.
    """
    numerator, denominator = forest.bar.as_integer_ratio()
    exploded = dense_nodes.select("node", "text").mapInArrow(
        forest.list_shingles, "node long, n_shingles long, shingle long"
    )
    node_shingles = scratch.stash(exploded)
    shared_shingles = lookup_join(
        node_shingles,
        node_shingles.groupBy("shingle").count().filter("count > 1"),
        ["shingle"],
        "inner",
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    prefixes = scratch.stash(
        shared_shingles.withColumn(
            "remaining", F.row_number().over(frequency_window).cast("long")
        )
        .filter(f"remaining * {denominator} >= n_shingles * {numerator}")
        .selectExpr(
            "node",
            "n_shingles",
            "shingle",
            f"remaining * {numerator + denominator} DIV {numerator} - n_shingles AS reach",
        )
    )
    anchor_aggs = [
        "min(node) AS anchor",
        "min(n_shingles) AS smallest",
        "max(reach) AS farthest",
    ]
    anchors = (
        prefixes.filter("n_shingles <= reach")
        .groupBy("shingle")
        .agg(*map(F.expr, anchor_aggs))
    )
    return (
        lookup_join(prefixes, anchors, ["shingle"], "inner")
        .filter("node != anchor AND smallest <= reach AND n_shingles <= farthest")
        .selectExpr("stack(2, node, anchor, anchor, node) AS (a, b)", "0L AS depth")
        .distinct()
    )


def _assign_neighbourhoods(
    nodes: DataFrame, edges: DataFrame, block_texts: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the nodes with a candidate edge, with their ``neighbourhood`` and ``load`` (fraction of a block)."""
    depths = edges.groupBy(F.col("a").alias("node")).agg(F.sum("depth").alias("depth"))
    candidates = depths.join(connected_components(edges, scratch), "node", "left").join(
        nodes, "node"
    )
    load_expr = f"cast(least(1, greatest(1, n_shingles / {_SHINGLES_PER_TEXT}) / {block_texts}) AS decimal(9, 8)) AS load"
    return candidates.selectExpr(
        "node", "key", "depth", "coalesce(component, node) AS neighbourhood", load_expr
    )


def _with_blocks_and_hubs(members: DataFrame) -> DataFrame:
    """Add each neighbourhood's number of ``blocks`` and flag its hub, the node with the highest total edge depth."""
    totals = members.groupBy("neighbourhood").agg(
        F.expr("bigint(ceil(sum(load))) AS blocks"),
        F.expr("max_by(node, (depth, node)) AS hub"),
    )
    return lookup_join(members, totals, ["neighbourhood"]).withColumn(
        "is_hub", F.expr("node = hub")
    )


def _compute_exact_edges(
    members: DataFrame, forest: LSHForest, scratch: ScratchSpace
) -> DataFrame:
    """Return edges ``(a, b)`` giving the same components as an all-pairs comparison within each neighbourhood."""

    def assign_buckets(
        texts: DataFrame, bucket_col: str, count_col: str, replicate_when: str = "false"
    ) -> DataFrame:
        buckets_expr = f"if({replicate_when}, sequence(0, {count_col} - 1), array(pmod(xxhash64(key), {count_col})))"
        return texts.withColumn(bucket_col, F.explode(F.expr(buckets_expr)))

    def find_matches(texts: DataFrame, *bucket_cols: str) -> DataFrame:
        blocks = texts.select(
            "neighbourhood", *bucket_cols, "node", "is_hub", "text"
        ).groupBy("neighbourhood", *bucket_cols)
        return blocks.applyInArrow(
            lambda block: forest.link(block), "a long, b long, with_hub boolean"
        )

    block_edges = scratch.stash(
        find_matches(
            assign_buckets(members, "block", "blocks", replicate_when="is_hub"), "block"
        )
    )
    outlier_ids = block_edges.filter("NOT with_hub").select(F.col("a").alias("node"))
    outliers = scratch.stash(
        members.filter("blocks > 1").join(outlier_ids, "node", "left_semi")
    )
    if outliers.isEmpty():
        return block_edges
    band_counts = outliers.groupBy("neighbourhood").agg(
        F.expr("bigint(ceil(sum(load))) AS bands")
    )
    probes, candidates = (
        lookup_join(side, band_counts, ["neighbourhood"], "inner")
        for side in (outliers, members)
    )
    probes = assign_buckets(
        assign_buckets(probes, "band", "bands"),
        "block",
        "blocks",
        replicate_when="true",
    )
    candidates = assign_buckets(
        assign_buckets(candidates, "band", "bands", replicate_when="true"),
        "block",
        "blocks",
    )
    return block_edges.union(
        find_matches(probes.unionByName(candidates), "band", "block")
    )
