"""Tests that BPE encoding with forced token boundaries produces the same IDs as the tokenizers library."""

import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from salesmart.llm import bpe, queries
from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    load_sample_texts,
    make_invalid_key_documents,
)

BYTE_LEVEL_TOKENIZER_PATH = os.path.join(
    os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
)
TEXT_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "</w>",
    " ",
    "  ",
    "\n",
    "\u00a0",
    "'s",
    "'LL",
    "aaa",
    "Σ",
    "\u0301",
    "7",
]
TEXT_FRAGMENTS += [" The", " ÉtÉ", " ßÿÞ", ".", ","]
TEXT_STRATEGY = st.lists(
    st.one_of(st.sampled_from(TEXT_FRAGMENTS), st.text(max_size=6)), max_size=12
).map("".join)


@pytest.fixture(
    scope="module",
    params=[queries.tokenizer_file(), BYTE_LEVEL_TOKENIZER_PATH],
    ids=["word ends", "bytes"],
)
def both(request):
    return bpe.Vocabulary(request.param), Tokenizer.from_file(request.param)


def assert_tokenizers_match(tokenizer_pair, texts):
    vocabulary, reference = tokenizer_pair
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert vocabulary.decode(ids).to_pylist() == reference.decode_batch(
        ids.to_pylist(), skip_special_tokens=False
    )


@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=8))
@settings(deadline=None, database=None, derandomize=True)
def test_matches_reference_on_arbitrary_text(both, texts):
    assert_tokenizers_match(both, texts)


def test_matches_reference_on_very_long_words(both):
    rng = random.Random(1)
    assert_tokenizers_match(
        both,
        [
            "a" * 50_001,
            "".join(rng.choices("etaoin", k=30_000)),
            "-" * 97,
            " " * 300,
            "語" * 5000,
        ],
    )


def test_splits_words_only_at_forced_token_boundaries(both):
    _, fragments_by_word = both[0].fragments(
        np.frombuffer(b"thethe7!", np.uint8), np.array([0, 3, 8])
    )
    assert fragments_by_word.tolist() == [0, 1, 4]


def test_query_matches_reference_tokenizer(spark, corpus):
    expected = brute_force.token_digests(
        load_sample_texts(corpus), queries.tokenizer_file()
    )
    assert_rows_equal(queries.token_digests(spark, corpus), expected)


def test_round_trips_documents_with_invalid_keys(spark):
    rows = bpe.decode_documents(
        bpe.encode_documents(
            make_invalid_key_documents(spark), BYTE_LEVEL_TOKENIZER_PATH
        ),
        BYTE_LEVEL_TOKENIZER_PATH,
    ).collect()
    assert len(rows) == 5 and all(
        (row.decoded, row.n_tokens) == (row.text or "", len(row.token_ids))
        for row in rows
    )
    assert_conflicting_columns_preserved(rows)


def test_null_and_unknown_ids_decode_to_empty_string(both):
    assert (
        both[0]
        .decode(pa.array([None, [], [-1, None, 10**6]], pa.list_(pa.int32())))
        .to_pylist()
        == [""] * 3
    )


def test_rejects_unsupported_tokenizer(tmp_path):
    config = json.loads(Path(BYTE_LEVEL_TOKENIZER_PATH).read_text("utf-8"))
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError):
        bpe.Vocabulary(str(tmp_path / "random.json"))
