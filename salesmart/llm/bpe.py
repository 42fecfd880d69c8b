"""Byte-pair encoding and decoding, with forced-boundary splitting.

If two bytes are never adjacent in any vocabulary token, no merge can join them, so the text can be
split between them. The resulting fragments are encoded independently and their token ids
concatenated. Fragments are short and repeat often, so each task deduplicates them and merges the
distinct ones together using vectorized array operations. No shuffle is required.

The vocabulary is a byte-level BPE file from the ``tokenizers`` library. The library itself is used
only to run the file's normalizer and pre-tokenizer.
"""

import heapq
import json
import re
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm.batches import lengths_to_offsets, with_arrow_columns

# Byte-level vocabularies map these bytes to themselves, and all other bytes to code points starting at 256.
_PRINTABLE_BYTES = [*range(33, 127), *range(161, 173), *range(174, 256)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_TO_BYTES = dict(enumerate(_NON_PRINTABLE_BYTES, 256))
_TO_CHARACTERS = np.array(
    [
        byte if byte in _PRINTABLE_BYTES else 256 + _NON_PRINTABLE_BYTES.index(byte)
        for byte in range(256)
    ]
)
# Each added token is represented by a single placeholder character above the byte-level alphabet.
_FIRST_PLACEHOLDER = 256 + len(_NON_PRINTABLE_BYTES)

# Most chunks are a space followed by Latin letters. The sample probes whether a tokenizer treats these as one word.
_PLAIN_CHUNK = r"\A [A-Za-zÀ-ÖØ-öø-ÿ]+\z"
_PLAIN_SAMPLE = " camelCaseÉtéß"
# Vectorized merging takes one iteration per merge, so longer fragments are merged individually using a heap.
_LONG_FRAGMENT_LENGTH = 96


def encode_documents(
    documents_df: DataFrame, tokenizer_file: str, keep_text: bool = True
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, without inserting special tokens or truncating. Null text is treated as empty.

    The tokenizer file is read on the driver, and its lookup tables (a few megabytes) are shipped with the tasks.
    """
    vocabulary = Vocabulary(tokenizer_file)
    result_ddl = "token_ids array<int>"
    encoded_df = with_arrow_columns(
        documents_df,
        "text",
        lambda texts: [vocabulary.encode(texts)],
        result_ddl,
        keep_text,
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


def decode_documents(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``token_ids`` into a new ``decoded`` column. Null gives an empty string, and unknown ids are skipped."""
    vocabulary = Vocabulary(tokenizer_file)
    return with_arrow_columns(
        encoded_df,
        "token_ids",
        lambda ids: [vocabulary.decode(ids)],
        "decoded string",
        keep_source=True,
    )


def round_trip(documents_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode in one pass, replacing ``text`` with ``token_bytes`` (little-endian uint32 ids) and ``decoded``."""
    vocabulary = Vocabulary(tokenizer_file)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = vocabulary.encode(texts)
        return [
            _runs_to_binary(
                ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
            ),
            vocabulary.decode(ids),
        ]

    return with_arrow_columns(
        documents_df,
        "text",
        encode_and_decode,
        "token_bytes binary, decoded string",
        keep_source=False,
    )


class _PreTokenizerBehavior(NamedTuple):
    """How a tokenizer's normalizer and pre-tokenizer transform a chunk matching ``_PLAIN_CHUNK``."""

    drops_space: bool
    lowers: bool

    def words(self, chunks: pa.Array) -> pa.Array:
        trimmed = pc.ascii_ltrim_whitespace(chunks) if self.drops_space else chunks
        return (pc.utf8_lower(trimmed) if self.lowers else trimmed).cast(pa.binary())


class Vocabulary:
    """Encoding and decoding lookup tables built from a tokenizer file."""

    def __init__(self, tokenizer_file: str):
        content = Path(tokenizer_file).read_text("utf-8")
        config = json.loads(content)
        tokenizer = Tokenizer.from_str(content)
        _check_supported(config)
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        vocab = config["model"]["vocab"]
        word_suffix = config["model"]["end_of_word_suffix"] or ""
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.stand_ins = {
            token: chr(code)
            for code, token in enumerate(added_tokens, _FIRST_PLACEHOLDER)
        }
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self.added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        behaviors = (
            _PreTokenizerBehavior(drops_space, lowercases)
            for drops_space in (False, True)
            for lowercases in (False, True)
        )
        sample_words = [
            word.translate(_TO_BYTES).encode("latin-1")
            for word in self._words(_PLAIN_SAMPLE)
        ]
        self.habits = next(
            (
                b
                for b in behaviors
                if b.words(pa.array([_PLAIN_SAMPLE])).to_pylist() == sample_words
            ),
            None,
        )

        # Token id of each character in word-internal and word-final position.
        alphabet = list(map(chr, range(_FIRST_PLACEHOLDER)))
        self.inner_ids, self.final_ids = (
            np.array(
                [
                    *(vocab.get(character + suffix, -1) for character in alphabet),
                    *added_tokens.values(),
                ],
                np.int32,
            )
            for suffix in ("", word_suffix)
        )
        self.joinable = np.zeros((len(self.inner_ids),) * 2, bool)
        vocab_codes = _code_points(
            " ".join(
                token.removesuffix(word_suffix)
                for token in vocab
                if token not in added_tokens
            )
        )
        self.joinable[vocab_codes[:-1], vocab_codes[1:]] = True

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self.pairs = pa.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], pa.int64()
        )
        self.ranks = {pair: rank for rank, pair in enumerate(self.pairs.to_pylist())}
        self.merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )

        # Without a decoder, tokens are emitted verbatim and separated by spaces.
        self.separator = b"" if config["decoder"] else b" "
        bytes_by_id = {
            token_id: (
                token.translate(_TO_BYTES).encode("latin-1")
                if config["decoder"]
                else token.encode()
            )
            for token, token_id in vocab.items()
            if token not in added_tokens
        } | {token_id: token.encode() for token, token_id in added_tokens.items()}
        self.spellings = pa.array(
            [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        chunks, chunk_offsets = _split_chunks(texts)
        chunks = chunks.dictionary_encode()
        distinct_chunks = chunks.dictionary.cast(pa.string())
        is_plain = pc.and_(
            pc.match_substring_regex(distinct_chunks, _PLAIN_CHUNK),
            self.habits is not None,
        )
        plain_bytes, plain_offsets = _string_buffers(
            (self.habits or _PreTokenizerBehavior(False, False)).words(
                distinct_chunks.filter(is_plain)
            )
        )
        plain_ids = self._encode_words(_TO_CHARACTERS[plain_bytes], plain_offsets)

        fallback_chunks = [
            list(self._words(chunk))
            for chunk in distinct_chunks.filter(pc.invert(is_plain)).to_pylist()
        ]
        words = [word for chunk_words in fallback_chunks for word in chunk_words]
        word_ids = self._encode_words(
            _code_points("".join(words)),
            lengths_to_offsets([len(word) for word in words]),
        )
        chunk_ids = pa.concat_arrays(
            [
                _concat_list_runs(
                    word_ids,
                    lengths_to_offsets(
                        [len(chunk_words) for chunk_words in fallback_chunks]
                    ),
                ),
                plain_ids,
            ]
        )
        inverse_indices = pa.array(np.argsort(pc.sort_indices(is_plain)))
        return _concat_list_runs(
            chunk_ids.take(inverse_indices.take(chunks.indices)), chunk_offsets
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Invalid UTF-8 bytes become replacement characters."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_known = (flat_ids >= 0) & (flat_ids < len(self.spellings))
        offsets = lengths_to_offsets(is_known)[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.spellings.take(flat_ids[is_known])),
            self.separator,
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def fragments(
        self, codes: np.ndarray, word_offsets: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Split byte-level words at forced boundaries; return each fragment's unmerged ids and per-word fragment offsets."""
        symbols = self.inner_ids[codes]
        symbols[word_offsets[1:] - 1] = self.final_ids[codes[word_offsets[1:] - 1]]
        is_boundary = np.ones(len(codes) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[codes[:-1], codes[1:]]
        is_boundary[word_offsets] = True
        return (
            _runs_to_binary(symbols, np.flatnonzero(is_boundary)),
            lengths_to_offsets(is_boundary)[word_offsets],
        )

    def _encode_words(
        self, codes: np.ndarray, word_offsets: np.ndarray
    ) -> pa.ListArray:
        fragments, fragment_offsets = self.fragments(codes, word_offsets)
        fragments = fragments.dictionary_encode()
        return _concat_list_runs(
            self._merged(fragments.dictionary).take(fragments.indices), fragment_offsets
        )

    def _words(self, chunk: str) -> Iterator[str]:
        for part in self.added_pattern.split(chunk):
            if part in self.stand_ins:
                yield self.stand_ins[part]
            else:
                normalized = (
                    part
                    if self.normalizer is None
                    else self.normalizer.normalize_str(part)
                )
                yield from (
                    word for word, _ in self.splitter.pre_tokenize_str(normalized)
                )

    def _merged(self, fragments: pa.Array) -> pa.ListArray:
        """Apply vectorized BPE merges: each iteration merges the leftmost lowest-rank pair in every fragment."""
        data, byte_offsets = _string_buffers(fragments)
        symbols, offsets = data.view(np.int32).astype(np.int64), byte_offsets // 4
        fragment_indices, lengths = np.arange(len(fragments)), np.diff(offsets)
        is_long = lengths > _LONG_FRAGMENT_LENGTH
        finished_ids = [
            self._merged_alone(symbols[offsets[index] : offsets[index + 1]])
            for index in fragment_indices[is_long]
        ]
        finished_indices = [
            np.repeat(fragment_indices[is_long], [len(ids) for ids in finished_ids])
        ]
        symbols, lengths, fragment_indices = (
            symbols[np.repeat(~is_long, lengths)],
            lengths[~is_long],
            fragment_indices[~is_long],
        )
        while len(fragment_indices):
            offsets = lengths_to_offsets(lengths)
            pairs = symbols << 32 | np.roll(symbols, -1)
            pairs[offsets[1:] - 1] = -1
            ranks = (
                pc.index_in(pairs, self.pairs)
                .fill_null(len(self.pairs))
                .to_numpy()
                .astype(np.int64)
            )
            ranks, positions = np.divmod(
                np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), offsets[:-1]),
                2**32,
            )
            can_merge = ranks < len(self.pairs)
            is_active = np.repeat(can_merge, lengths)
            finished_ids.append(symbols[~is_active])
            finished_indices.append(
                np.repeat(fragment_indices[~can_merge], lengths[~can_merge])
            )
            symbols[positions[can_merge]] = self.merged_ids[ranks[can_merge]]
            is_active[positions[can_merge] + 1] = False
            symbols, lengths, fragment_indices = (
                symbols[is_active],
                lengths[can_merge] - 1,
                fragment_indices[can_merge],
            )
        ids = np.concatenate([*finished_ids, symbols]).astype(np.int32)
        parent_indices = np.concatenate(finished_indices)
        offsets = lengths_to_offsets(
            np.bincount(parent_indices, minlength=len(fragments))
        )
        return pa.ListArray.from_arrays(
            offsets, ids[np.argsort(parent_indices, kind="stable")]
        )

    def _merged_alone(self, fragment: np.ndarray) -> np.ndarray:
        """Apply BPE merges to one long fragment using a heap and a linked list; -1 marks the ends and removed nodes."""
        symbols = [-1, *fragment.tolist(), -1]
        prev_pos = list(range(-1, len(symbols) - 1))
        next_pos = list(range(1, len(symbols) + 1))

        def get_pair_rank(pos: int) -> int | None:
            return self.ranks.get(symbols[pos] << 32 | symbols[next_pos[pos]])

        heap = sorted(
            (rank, pos)
            for pos in range(len(fragment))
            if (rank := get_pair_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_pair_rank(pos) == rank:
                removed_pos = next_pos[pos]
                symbols[pos], symbols[removed_pos] = int(self.merged_ids[rank]), -1
                next_pos[pos], prev_pos[next_pos[removed_pos]] = (
                    next_pos[removed_pos],
                    pos,
                )
                for changed_pos in (prev_pos[pos], pos):
                    if (rank := get_pair_rank(changed_pos)) is not None:
                        heapq.heappush(heap, (rank, changed_pos))
        return np.array([symbol for symbol in symbols if symbol >= 0])


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer_json = json.dumps(config["pre_tokenizer"])
    unsupported_options = [
        model.get(name)
        for name in (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
    ]
    for token in config["added_tokens"]:
        unsupported_options += [
            token["lstrip"],
            token["rstrip"],
            token["single_word"],
            re.search(r"[\s.,]", token["content"]),
        ]
        unsupported_options.append(token["normalized"] and config["normalizer"])
    is_byte_level = (
        '"ByteLevel"' in pre_tokenizer_json
        and (config["decoder"] or {}).get("type", "ByteLevel") == "ByteLevel"
    )
    if (
        model["type"] != "BPE"
        or not is_byte_level
        or '"add_prefix_space": true' in pre_tokenizer_json
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at known pre-tokenizer boundaries: between visible ASCII and a space, or a-z and a period or comma."""
    data, offsets = _string_buffers(texts.fill_null(""))
    is_boundary = np.zeros(len(data) + 1, bool)
    left, right = data[:-1], data[1:]
    is_boundary[1:-1] = (right == ord(" ")) & (left > ord(" ")) & (left <= ord("~"))
    is_boundary[1:-1] |= (
        ((right == ord(".")) | (right == ord(",")))
        & (left >= ord("a"))
        & (left <= ord("z"))
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return _runs_to_binary(data, boundaries), np.searchsorted(boundaries, offsets)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string array's data buffer and zero-based offsets as NumPy arrays."""
    values = values.cast(pa.binary())
    offsets = np.frombuffer(values.buffers()[1], np.int32)[values.offset :][
        : len(values) + 1
    ]
    return (
        np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _runs_to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each run of values delimited by ``offsets`` into one binary string."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _concat_list_runs(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate each run of lists delimited by ``offsets`` into one list."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
