"""Substring deduplication with a prefix-partitioned suffix tree (Mansour et al., "ERA", 2011).

The word-level suffix tree of the corpus is never built in full. It is partitioned by variable-length
prefixes, with frequent prefixes extended until each covers few enough suffixes. The prefixes are
assigned to groups that fit in a task's memory, and each task builds its group's subtrees. An
internal node at least as deep as the minimum passage length is a repeat, and its leaves are the
occurrences. Occurrences starting at consecutive words belong to the same longer repeat and are
merged into a maximal span.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.expressions import WHITESPACE, WORD, remove_spans
from salesmart.llm.rows import document_key, pack_rows, unpack_rewritten_rows
from salesmart.llm.suffix_trees import (
    MAX_PREFIX_BYTES,
    CHUNK_SCHEMA,
    deal,
    merge_repeat_spans,
    find_repeats_in_group,
    sample_paths,
)
from salesmart.operators.joins import lookup_join
from salesmart.sinks.workspace import ScratchSpace, stash

SUFFIXES_PER_GROUP = 2**21

# A prefix is extended while it would fill more than 1 / _PREFIXES_PER_GROUP of a group.
_PREFIXES_PER_GROUP = 16
# Approximate number of paths sampled per group for planning. Affects group sizes, not the result.
_SAMPLES_PER_GROUP = 1024

_SPANS_SCHEMA = "id long, variant int, spans array<struct<start int, end int>>"


def remove_repeated_passages(
    documents: DataFrame, min_words: int = 20, group_suffixes: int = SUFFIXES_PER_GROUP
) -> DataFrame:
    """Remove from ``text`` every window of ``min_words`` words that also starts earlier in the corpus.

    Earlier means in a preceding document or earlier in the same one, always in the original input.
    Adds ``n_removed`` and ``removed_spans``, whose ``start`` and exclusive ``end`` are zero-based word
    offsets. Each word is removed along with its leading whitespace.

    All rows are returned, and null or short texts are unchanged. Duplicate rows count as one document
    and are rewritten identically.
    """
    if min_words < 1:
        raise ValueError("a passage has at least one word")
    spans = stash(
        _find_repeated_spans(
            documents.select(document_key(), "text"), min_words, group_suffixes
        )
    )
    tokens = F.regexp_extract_all(
        "row.text", F.lit(f"{WHITESPACE}*+{WORD}|{WHITESPACE}+"), 0
    )
    deduplicated_text = F.concat_ws("", remove_spans(tokens, F.col("spans")))
    with_spans = lookup_join(pack_rows(documents, document_key()), spans, ["key"])
    removed_spans = F.coalesce("spans", F.array())
    return unpack_rewritten_rows(
        with_spans.withColumn(
            "text",
            F.when(F.isnull("spans"), F.col("row.text")).otherwise(deduplicated_text),
        ),
        removed_spans=removed_spans,
        n_removed=F.aggregate(
            removed_spans,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
    )


def plan_prefixes(
    texts: DataFrame, depth: int, group_suffixes: int
) -> tuple[np.ndarray, int]:
    """Return the prefixes with too many distinct suffixes (fewer than 100 per group) and the number of groups."""
    sample_interval = max(1, group_suffixes // _SAMPLES_PER_GROUP)
    prefixes = [
        F.shiftrightunsigned("head", 64 - 8 * num_bytes) + 2 ** (8 * num_bytes)
        for num_bytes in range(1, MAX_PREFIX_BYTES)
    ]
    sampled = texts.mapInArrow(
        partial(sample_paths, depth=depth, one_in=sample_interval),
        "suffixes long, heads array<long>",
    )
    with ScratchSpace(texts.sparkSession) as scratch:
        sampled = scratch.stash(sampled)
        paths = sampled.select(F.explode("heads").alias("head")).distinct()
        prefix_counts = (
            paths.select(F.explode(F.array(*prefixes)).alias("prefix"))
            .groupBy("prefix")
            .count()
        )
        hot_prefixes = prefix_counts.filter(
            F.col("count") * sample_interval * _PREFIXES_PER_GROUP > group_suffixes
        ).toArrow()["prefix"]
        num_suffixes = sampled.agg(F.sum("suffixes")).first()[0] or 0
    return hot_prefixes.to_numpy().astype(np.uint64), math.ceil(
        num_suffixes / group_suffixes
    )


def _find_repeated_spans(
    keyed: DataFrame, depth: int, group_suffixes: int
) -> DataFrame:
    """Return ``(key, spans)`` for the documents that repeat an earlier passage."""
    texts = keyed.select("key.*", "text")
    hot_prefixes, num_groups = plan_prefixes(texts, depth, group_suffixes)
    num_groups = max(num_groups, texts.sparkSession.sparkContext.defaultParallelism)

    def find_repeats(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return find_repeats_in_group(chunks, depth, 2 * group_suffixes, num_groups)

    return (
        # Sort for determinism: a retried task must produce the same slices and emit the same chunks.
        texts.sortWithinPartitions("id", "variant")
        .mapInArrow(
            partial(deal, depth=depth, crowded=hot_prefixes, groups=num_groups),
            CHUNK_SCHEMA,
        )
        .groupBy("group")
        .applyInArrow(find_repeats, CHUNK_SCHEMA)
        .groupBy("group")
        .applyInArrow(lambda chunks: merge_repeat_spans(chunks, depth), _SPANS_SCHEMA)
        .select(F.struct("id", "variant").alias("key"), "spans")
    )
