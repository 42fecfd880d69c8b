"""Graph algorithms whose iteration count is logarithmic in the path length."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import lookup_join
from salesmart.session import run_concurrently
from salesmart.sinks.workspace import ScratchSpace, limit_output_files, stash

# The stride length is doubled only while the self-join's row count stays within this multiple of the edge count.
MAX_STRIDE_GROWTH = 16


def connected_components(
    edges: DataFrame, scratch: ScratchSpace | None = None
) -> DataFrame:
    """Given edges ``(a, b)``, map each ``node`` to its ``component``, the smallest node it is connected to.

    That smallest node has no row of its own. Implements the alternating large-star and small-star
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). If ``scratch``
    is given, intermediate and final results are stored there and deleted along with it.
    """
    materialise = scratch.stash if scratch else stash
    parent_edges = materialise(
        edges.filter("a != b").selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS parent"
        )
    )
    # Neither step increases the edge count, so the initial count is an upper bound.
    max_edges = parent_edges.count()
    while True:
        children = materialise(
            limit_output_files(_summarize_child_nodes(parent_edges), max_edges)
        )
        has_multiple_parents, has_grandparents = children.agg(
            F.bool_or("is_fork"), F.bool_or("is_parent")
        ).first()
        if not (has_multiple_parents or has_grandparents):
            return children.selectExpr("node", "lowest AS component")
        parent_edges = materialise(
            limit_output_files(_large_star(parent_edges, children), max_edges)
        )
        # Small-star only affects nodes with multiple parents, and large-star never creates such nodes.
        if has_multiple_parents:
            parent_edges = materialise(
                limit_output_files(_small_star(parent_edges), max_edges)
            )


def _summarize_child_nodes(edges: DataFrame) -> DataFrame:
    """Return each child ``node`` with its ``lowest`` parent, whether it has several, and whether it is a parent."""
    endpoints = edges.selectExpr(
        "stack(2, node, parent, parent, NULL) AS (node, parent)"
    )
    agg_exprs = [
        "min(parent) AS lowest",
        "min(parent) != max(parent) AS is_fork",
        "bool_or(parent IS NULL) AS is_parent",
    ]
    return (
        endpoints.groupBy("node")
        .agg(*map(F.expr, agg_exprs))
        .filter("lowest IS NOT NULL")
    )


def _large_star(edges: DataFrame, children: DataFrame) -> DataFrame:
    grandparents = children.selectExpr("node AS parent", "lowest")
    return lookup_join(edges, grandparents, ["parent"]).selectExpr(
        "node", "coalesce(lowest, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    joined = lookup_join(
        edges, edges.groupBy("node").agg(F.min("parent").alias("lowest")), ["node"]
    )
    return joined.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def compute_path_totals(
    edges: DataFrame, roots: DataFrame, max_stride_growth: int = MAX_STRIDE_GROWTH
) -> DataFrame:
    """Traverse distinct edges ``(source, target, weight)`` from every ``source`` in ``roots``.

    Returns one row per root and reachable ``target``: ``depth`` is the shortest path length in
    edges, and ``weight`` is the sum over all paths of the product of their edge weights, or null
    if a cycle produces infinitely many paths.

    Each iteration doubles the path length covered by appending a *stride* (a path of that many
    edges) to all known paths. A pair is *open* if the latest iteration added paths to it. Once two
    consecutive iterations leave the same pairs open, each is downstream of another open pair and
    therefore of a cycle, and no other pair can gain a path.
    """
    stride = stash(
        edges.selectExpr(
            "source", "target", "cast(weight AS double) AS weight", "1L AS depth"
        )
    )
    max_stride_rows = max_stride_growth * stride.count()
    reached = stash(
        stride.join(roots, "source", "left_semi").withColumn("is_open", F.lit(True))
    )
    num_strides = 1
    while True:
        (reached, converged), doubled_stride = run_concurrently(
            edges.sparkSession,
            partial(_extend_paths, reached, stride, num_strides),
            partial(_double_stride, stride, max_stride_rows),
        )
        if converged:
            return reached.selectExpr(
                "source", "target", "depth", "if(is_open, NULL, weight) AS weight"
            )
        if doubled_stride is None:
            num_strides *= 2
        else:
            stride = doubled_stride


def _extend_paths(
    reached: DataFrame, stride: DataFrame, num_strides: int
) -> tuple[DataFrame, bool]:
    """Return the known paths merged with their extensions by ``num_strides`` strides, and a convergence flag."""
    paths = reached
    for _ in range(num_strides - 1):
        paths = stash(_merge_paths(_append_stride(paths, stride)))
    combined = reached.selectExpr(
        "source", "target", "weight", "depth", "is_open AS was_open"
    ).unionByName(
        _append_stride(paths, stride).withColumn("is_open", F.lit(True)),
        allowMissingColumns=True,
    )
    extended = stash(_merge_paths(combined, "was_open", "is_open"))
    return (
        extended,
        not extended.selectExpr(
            "bool_or(is_open) AND bool_or(is_open != was_open)"
        ).first()[0],
    )


def _double_stride(stride: DataFrame, max_rows: int) -> DataFrame | None:
    """Self-join ``stride`` to double its path length, or return None if the join would exceed ``max_rows``."""
    endpoints = stride.selectExpr(
        "stack(2, source, true, target, false) AS (node, leaves)"
    )
    join_sizes = endpoints.groupBy("node").agg(
        F.expr("double(count_if(leaves)) * count_if(NOT leaves) AS pairs")
    )
    if (join_sizes.agg(F.sum("pairs")).first()[0] or 0) > max_rows:
        return None
    return stash(_merge_paths(_append_stride(stride, stride)))


def _append_stride(paths: DataFrame, stride: DataFrame) -> DataFrame:
    next_hops = stride.selectExpr(
        "source AS target", "target AS next", "weight AS factor", "depth AS length"
    )
    return paths.join(next_hops, "target").selectExpr(
        "source",
        "next AS target",
        "weight * factor AS weight",
        "depth + length AS depth",
    )


def _merge_paths(paths: DataFrame, *flags: str) -> DataFrame:
    return paths.groupBy("source", "target").agg(
        F.sum("weight").alias("weight"),
        F.min("depth").alias("depth"),
        *(F.expr(f"count_if({flag}) > 0 AS {flag}") for flag in flags),
    )
