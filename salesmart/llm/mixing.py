"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

Each source is a stream of its documents in random order, repeated if necessary and truncated at its
target. The stream is divided into blocks of words, which gives the source an exact quota of blocks.
A binary tree over the output shards distributes these quotas: each node samples its left child's share
from its own quotas without replacement. This gives every shard the same distribution as a global
shuffle of all blocks while operating only on counts. Each shard then takes that many blocks from its
own range of each source's permuted blocks, and shuffles their documents locally.

All randomness comes from hashing the seed, so reruns and task retries are deterministic.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.expressions import let, uniform, words
from salesmart.llm.rows import doc_id_from_key, document_key, pack_rows, unpack_rows
from salesmart.operators.joins import lookup_join
from salesmart.operators.running import with_row_index, running_sum
from salesmart.sinks.workspace import stash

# A prime larger than any block count, so multiplying by it modulo the count is a permutation.
_PERMUTING_PRIME = 1_000_000_000_000_000_003
# Outcomes more than _TAIL * (stddev + 1) from the mean have negligible probability in double precision.
_TAIL = 10
_LEVELS_PER_SHUFFLE = 6


class MixPlan(NamedTuple):
    """The documents sampled for a mix and their shard assignments, without the text."""

    members: DataFrame
    """One row per distinct document: ``source``, ``key``, ``size`` in words, and ``copies`` (its input row count)."""
    targets: DataFrame
    """One row per source: ``source``, ``source_size``, ``weight`` and ``target``."""
    draws: DataFrame
    """One row each time a document is sampled: ``source``, ``key``, ``shard`` and ``lot`` (the shard's sort key)."""


def round_robin_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Return ``(source, weight)``, assigning weights round-robin to sources sorted by code point, nulls last."""
    sources = documents.select("source", F.isnull("source").alias("unnamed")).distinct()
    cycle_index = (F.col("place") % len(weight_cycle)).cast("int")
    weight = F.lit([float(weight) for weight in weight_cycle])[cycle_index]
    return with_row_index(sources, "place", ["unnamed", "source"]).select(
        "source", weight.alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 2**12,
    shard_words: int = 2**22,
    min_shards: int = 8,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``total_share`` times the corpus word count, allocated to sources by ``(source, weight)``.

    Documents are sampled whole and at most ``max_epochs`` times, so a source misses its target by at
    most half a document. Null is treated as a regular source. Sources with no weight and documents with
    no words are excluded. Duplicate rows are sampled as a unit. Each tree node holds an array of the
    weighted sources, so this scales to thousands of sources but not millions.
    """
    doc_sizes = documents.select(
        "source", document_key(), F.size(words("text")).cast("long").alias("size")
    )
    members = stash(
        doc_sizes.groupBy("source", "key", "size").agg(F.count("*").alias("copies"))
    )
    source_sizes = members.groupBy("source").agg(
        F.expr("sum(size * copies) AS source_size")
    )
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    targets = source_targets(
        stash(lookup_join(source_sizes, weights, ["source"])), total_share, max_epochs
    )

    quotas = targets.select(
        "source", F.ceil(F.col("target") / block_words).alias("blocks")
    ).filter("blocks > 0")
    total_blocks = quotas.agg(F.sum("blocks")).first()[0] or 0
    shards = max(min_shards, math.ceil(total_blocks * block_words / shard_words))
    assignments = _assign_blocks(split_quotas(quotas, shards, seed), seed)
    draws = lookup_join(
        _build_source_streams(members, targets, block_words, seed),
        assignments,
        ["source", "block"],
        "inner",
    )
    sort_key = F.xxhash64(F.lit(seed), "shard", "epoch", "key", "source").alias("lot")
    return MixPlan(members, targets, draws.select("source", "key", "shard", sort_key))


def apply_mix(
    documents: DataFrame, plan: MixPlan, with_shard: bool = True
) -> DataFrame:
    """Return a row for each time a document is sampled, optionally with its ``shard``.

    Each shard is placed in a single partition, in random order.
    """
    sampled = lookup_join(
        pack_rows(documents, "source", document_key()),
        plan.draws,
        ["source", "key"],
        "inner",
    )
    shuffled = sampled.repartition("shard").sortWithinPartitions("shard", "lot")
    return (
        unpack_rows(shuffled, shard=F.col("shard"))
        if with_shard
        else unpack_rows(shuffled)
    )


def summarize_mix(plan: MixPlan) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, sampled words (``taken``) and ``source`` per input row."""
    draw_counts = plan.draws.groupBy("source", "key").agg(F.count("*").alias("times"))
    doc_stats = lookup_join(
        lookup_join(plan.members, draw_counts, ["source", "key"]),
        plan.targets,
        ["source"],
    )
    sampled_words = (F.col("size") * F.zeroifnull("times")).alias("taken")
    exploded = doc_stats.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return exploded.select(
        doc_id_from_key(F.col("key")).alias("doc_id"),
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
    )


def source_targets(
    sources: DataFrame, total_share: float, max_epochs: int
) -> DataFrame:
    """Add a ``target`` word count to ``(source, source_size, weight)``, proportional to the weight.

    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed
    among the other sources until none exceeds its cap.
    """
    weight = F.greatest("weight", F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= cap)
        remaining = total_share * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        rate, num_capped = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight))),
            F.count_if(is_capped),
        ).first()
        if rate is None or num_capped == prev_num_capped:
            return sources.withColumn("target", F.least(weight * words_per_weight, cap))
        words_per_weight = max(words_per_weight, rate)
        prev_num_capped = num_capped


def split_quotas(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Distribute ``(source, blocks)`` quotas across shards so that shard totals differ by at most one.

    Returns ``shard``, ``source``, ``blocks``, and the shard's block range as an offset (``start``) and length (``held``).
    """
    root_quota = F.struct(
        "source",
        "blocks",
        F.lit(0).cast("long").alias("start"),
        F.col("blocks").alias("held"),
    )
    nodes = quotas.agg(F.sort_array(F.collect_list(root_quota)).alias("quotas"))
    nodes = nodes.select(
        F.lit(0).alias("shard"), F.lit(shards).alias("leaves"), "quotas"
    )
    for level in range((shards - 1).bit_length()):
        if level and level % _LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition(
                quotas.sparkSession.sparkContext.defaultParallelism, "shard"
            )
        nodes = nodes.select(F.inline_outer(_split_node(seed)))
    return nodes.select("shard", F.inline("quotas"))


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of a population's ``successes`` appear in ``draws`` draws without replacement.

    Uses weighted reservoir sampling over the outcomes, deriving each outcome's unnormalized
    probability from the previous one.
    """
    success_rate = successes / population
    mean = draws * success_rate
    max_deviation = _TAIL * (
        1 + F.sqrt(mean * (1 - success_rate) * (1 - draws / population))
    )
    lower_bound = F.greatest(
        F.lit(0), draws + successes - population, F.floor(mean - max_deviation)
    )
    upper_bound = F.least(draws, successes, F.ceil(mean + max_deviation))

    def update_reservoir(acc: Column, outcome: Column) -> Column:
        total_weight = acc["seen"] + acc["odds"]
        choice = F.when(
            uniform(seed, outcome) * total_weight < acc["odds"], outcome
        ).otherwise(acc["choice"])
        pmf_ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (population - successes - draws + outcome + 1)
        )
        return F.struct(
            (acc["odds"] * pmf_ratio).alias("odds"),
            total_weight.alias("seen"),
            choice.alias("choice"),
        )

    initial_state = F.struct(
        F.lit(1.0).alias("odds"), F.lit(0.0).alias("seen"), lower_bound.alias("choice")
    )
    return F.aggregate(
        F.sequence(lower_bound, upper_bound), initial_state, update_reservoir
    )["choice"]


def _split_node(seed: int) -> Column:
    """Return an array of the node's two children, or of the node itself if it is a leaf (a single shard)."""
    shard = F.col("shard")
    leaves = F.col("leaves")
    quotas = F.col("quotas")
    left_leaves = F.shiftright(leaves, 1)

    def make_state(population: Column, draws: Column, counts: Column) -> Column:
        return F.struct(
            population.alias("population"), draws.alias("drawn"), counts.alias("counts")
        )

    def sample_source(state: Column, quota: Column) -> Column:
        population = state["population"]
        draws = state["drawn"]
        counts = state["counts"]
        draw_seed = F.xxhash64(F.lit(seed), shard, leaves, F.size(counts))
        return let(
            sample_hypergeometric(population, quota["held"], draws, draw_seed),
            lambda count: make_state(
                population - quota["held"],
                draws - count,
                F.concat(counts, F.array(count)),
            ),
        )

    def make_node(
        first_shard: Column, num_leaves: Column, node_quotas: Column
    ) -> Column:
        nonempty_quotas = F.filter(node_quotas, lambda quota: quota["held"] > 0)
        return F.struct(
            first_shard.alias("shard"),
            num_leaves.alias("leaves"),
            nonempty_quotas.alias("quotas"),
        )

    def subtract_blocks(quota: Column, count: Column) -> Column:
        return quota.withField("start", quota["start"] + count).withField(
            "held", quota["held"] - count
        )

    def make_children(counts: Column) -> Column:
        left = F.zip_with(
            quotas, counts, lambda quota, count: quota.withField("held", count)
        )
        right = F.zip_with(quotas, counts, subtract_blocks)
        return F.array(
            make_node(shard, left_leaves, left),
            make_node(shard + left_leaves, leaves - left_leaves, right),
        )

    total = F.aggregate(
        quotas["held"], F.lit(0).cast("long"), lambda acc, count: acc + count
    )
    initial_state = make_state(
        total,
        F.call_function("div", total * left_leaves, leaves),
        F.array().cast("array<long>"),
    )
    children = let(
        F.aggregate(quotas, initial_state, sample_source)["counts"], make_children
    )
    return F.when(leaves > 1, children).otherwise(
        F.array(make_node(shard, leaves, quotas))
    )


def _assign_blocks(block_ranges: DataFrame, seed: int) -> DataFrame:
    """Return ``(shard, source, block)`` rows. The ranges are disjoint, so every block is assigned exactly once."""
    positions = block_ranges.withColumn(
        "place", F.expr("explode(sequence(start, start + held - 1))")
    )
    permutation_sql = f"pmod(cast(place AS decimal(18)) * {_PERMUTING_PRIME} + xxhash64({seed}, source), blocks)"
    return positions.selectExpr(
        "shard", "source", f"bigint({permutation_sql}) AS block"
    )


def _build_source_streams(
    members: DataFrame, targets: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return ``(source, key, epoch, block)`` for each document occurrence whose midpoint falls before the target."""
    with_sort_key = members.filter("size > 0").withColumn(
        "lot", F.xxhash64(F.lit(seed), "key")
    )
    with_offsets = running_sum(
        with_sort_key, "reached", F.expr("size * copies"), ["lot", "key"], ["source"]
    )
    return (
        lookup_join(with_offsets, targets.filter("target > 0"), ["source"], "inner")
        .withColumn(
            "epoch", F.expr("explode(sequence(0, ceil(target / source_size) - 1))")
        )
        .withColumn(
            "middle", F.expr("epoch * source_size + reached - size * copies / 2")
        )
        .filter("middle < target")
        .select(
            "source",
            "key",
            "epoch",
            F.floor(F.col("middle") / block_words).alias("block"),
        )
    )
