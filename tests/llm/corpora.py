"""Small test corpora. All texts defined here are synthetic, and some are deliberately corrupted."""

import random
import string
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from salesmart.llm.tables import DOCUMENTS_SCHEMA
from salesmart.sources.tables import create_literal_df, get_table_path

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "id",
    "variant",
    "node",
    "host",
    "spans",
    "lot",
    "positions",
    "first",
    "_range",
    "odd.name",
)


def prose(seed, n_words):
    """Generate a text of ``n_words`` random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(n_words)
    )


def replace_words(text, *positions, mark="x"):
    """Return the text with ``mark`` appended to the words at the given positions."""
    return " ".join(
        word + mark if position in positions else word
        for position, word in enumerate(text.split(" "))
    )


def make_documents_df(spark, texts, source="web", lang="en"):
    """Build a DataFrame from ``{doc_id: text}``, or from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    rows = [
        (*row, source)[:3]
        for row in (texts.items() if isinstance(texts, dict) else texts)
    ]
    return create_literal_df(
        spark,
        [
            (doc_id, text, lang, doc_source, len(text or ""))
            for doc_id, text, doc_source in rows
        ],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df):
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(rows):
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def load_sample_texts(data_dir):
    table = pq.read_table(get_table_path(data_dir, "documents"))
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def write_documents(df, output_dir):
    Path(output_dir).mkdir(exist_ok=True)
    pq.write_table(df.toArrow(), get_table_path(str(output_dir), "documents"))
    return str(output_dir)


LONG_TEXT = prose("long", 40_000)

EDGE_CASE_TEXTS = {
    -5: None,
    0: "",
    1: " \t\r\n\x0b\x0c ",
    2: "One",
    3: "one",
    4: "ÉTÉ İstanbul ΟΔΟΣ straße é 😀 日本語 x y\x1cz\x00",
    5: "12 34 -- !! <|endoftext|> it's",
    6: "la " * 45,
    7: "\n".join([prose(7, 30), "", prose(7, 30), "# * | <b>\r"]),
    8: prose(7, 30).upper(),
    9: LONG_TEXT,
    10: replace_words(LONG_TEXT, 5, 20_000),
    2**62: prose(7, 30),
}


def make_invalid_key_documents(spark):
    """Build documents with a duplicate row, two texts sharing an ID, null values and conflicting column names."""
    rows = [
        (1, prose(1, 60)),
        (1, prose(1, 60)),
        (1, prose(2, 60)),
        (None, prose(1, 60), None),
        (None, None, None),
    ]
    return with_conflicting_columns(make_documents_df(spark, rows, lang=None))
