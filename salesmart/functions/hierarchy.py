"""Decode hex-encoded hierarchy ids such as ``5B40`` into paths such as ``/1/2/``."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bit patterns that encode one path segment, mapped to the offset added to the decoded value.
# The leading digits are the code's prefix, v is a value bit, - is padding, and T is the terminator
# bit, which is 0 if the segment continues with another code (rendered as "." instead of "/").
STEP_CODES = {
    "01vvT": 0,
    "100vvT": 4,
    "101vvvT": 8,
    "110vv-v-vvvT": 16,
    "1110vvv-vvv-v-vvvT": 80,
}


def node_path_sql(node: str) -> str:
    """Return SQL that decodes a node to its path. Null or empty is the root; invalid or odd-length hex gives null.

    Trailing zero bits are padding. In a truncated code, missing value bits default to 0
    and the segment ends there. Decoding stops when no code matches.
    """
    hex_digits = f"coalesce({node}, '')"
    words = f"regexp_extract_all({hex_digits}, '.{{1,8}}', 0)"
    bits = f"array_join(transform({words}, word -> lpad(conv(word, 16, 2), 4 * length(word), '0')), '')"
    code_pattern = "|".join(
        f"{_code_prefix(code)}.{{0,{len(code) - len(_code_prefix(code))}}}"
        for code in STEP_CODES
    )
    codes = (
        rf"regexp_extract_all(trim(TRAILING '0' FROM {bits}), r'\G({code_pattern})')"
    )
    when_clauses = " ".join(
        _step_case_sql(code, offset) for code, offset in STEP_CODES.items()
    )
    path = f"'/' || array_join(transform({codes}, code -> CASE {when_clauses} END), '')"
    return f"CASE WHEN length({hex_digits}) % 2 = 0 AND NOT {hex_digits} RLIKE '[^0-9A-Fa-f]' THEN {path} END"


def _code_prefix(code: str) -> str:
    return code[: code.index("v")]


def _step_case_sql(code: str, offset: int) -> str:
    value_bits = " || ".join(
        f"rpad(substr(code, {run.start() + 1}, {len(run[0])}), {len(run[0])}, '0')"
        for run in re.finditer("v+", code)
    )
    ordinal = f"cast(cast(conv({value_bits}, 2, 10) AS int) + {offset} AS string)"
    return f"WHEN startswith(code, '{_code_prefix(code)}') THEN {ordinal} || if(substr(code, {len(code)}) = '0', '.', '/')"


def node_path(node: str) -> Column:
    """Return ``node_path_sql`` as a Column."""
    return F.expr(node_path_sql(node))


def path_level(path: str) -> Column:
    """Return the depth of a path; the root is at level 0."""
    return F.regexp_count(path, F.lit("/")) - 1


def parent_path(path: str) -> Column:
    """Return the parent path (the longest proper prefix ending in ``/``), or null for the root."""
    return F.nullif(F.regexp_extract(path, "^(.*/).", 1), F.lit(""))


def ancestor_paths(path: str) -> Column:
    """Return all ancestor paths (proper prefixes ending in ``/``), root first."""
    slash_positions = f"filter(sequence(1, length({path})), i -> i < length({path}) AND substr({path}, i, 1) = '/')"
    return F.expr(f"transform({slash_positions}, i -> left({path}, i))")
