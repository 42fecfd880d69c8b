"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text returns an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def nested_literal(value: list, data_type: str) -> Column:
    """Embed a nested list in the query plan as a single literal."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def uniform(*seeds: Column) -> Column:
    """Return a pseudorandom number in [0, 1) derived only from the seeds, so task retries are deterministic."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(2**53)


def remove_spans(elements: Column, spans: Column) -> Column:
    """Remove the elements covered by sorted, disjoint ``(start, end)`` spans (zero-based, end-exclusive)."""

    def build_span_mask(span: Column, index: Column) -> Column:
        gap = span["start"] - F.coalesce(F.get(spans, index - 1)["end"], F.lit(0))
        return F.concat(
            F.array_repeat(F.lit(True), gap),
            F.array_repeat(F.lit(False), span["end"] - span["start"]),
        )

    return let(
        F.flatten(F.transform(spans, build_span_mask)),
        lambda keep_mask: F.filter(
            elements, lambda _, index: F.coalesce(F.get(keep_mask, index), F.lit(True))
        ),
    )
