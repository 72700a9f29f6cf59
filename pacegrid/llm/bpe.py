"""Byte-pair encoding (BPE) and decoding with a pretrained ``tokenizer.json`` vocabulary.

A word starts as a doubly linked list of byte symbols. A priority queue holds the rank of every
mergeable adjacent pair; the lowest rank is merged first, ties are broken by leftmost position, and
entries invalidated by an earlier merge are skipped when popped. A word of n bytes takes
O(n log n) time. Decoding concatenates the token strings.

Text is pre-tokenized with the tokenizer's own regex. Because Unicode versions differ on some
characters, ``tokenizers`` normalizes any text beyond plain Latin, and also pre-tokenizes text with
recently assigned code points. That library is never given the vocabulary or the merges.

No shuffle is required. The fixed-size vocabulary is broadcast, and each worker keeps a bounded
cache of encoded words.
"""

import json
import os
import re
import struct
import unicodedata
from collections.abc import Callable
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from pacegrid.llm.columns import text_or_empty
from pacegrid.llm.tasks import (
    limit_arrow_batch_size,
    build_list_array,
    broadcast_model,
    build_struct_array,
)
from pacegrid.storage import Location, join_path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

WORD_CACHE_SIZE = 600_000
_MAX_CACHED_WORD_LENGTH = 48
_TOMBSTONE = -1

# Pre-tokenizer regex for byte-level vocabularies that do not define their own.
_DEFAULT_PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Text without these characters is already in NFC and is treated the same by all Unicode versions.
_NON_LATIN_PATTERN = re.compile(r"[^\n\x20-\x7e\xa1-\u02ff]")

# A common normalizer sequence: apply NFC, collapse whitespace, and lowercase.
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


def get_tokenizer_path(filename: str, directory: Location | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return join_path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], filename)


def apply_merges(
    symbols: list[int], merges: dict[tuple[int, int], tuple[int, int]]
) -> list[int]:
    """Apply BPE merges to one word. ``merges`` maps a pair of ids to ``(rank, merged_id)``."""
    end = len(symbols)
    symbols = [*symbols, _TOMBSTONE]
    prev_pos = [end, *range(end)]
    next_pos = list(range(1, end + 2))
    candidates = enumerate(map(merges.get, zip(symbols, symbols[1:])))
    queue = [(merge[0], pos, merge) for pos, merge in candidates if merge]
    heapify(queue)
    while queue:
        _, pos, merge = heappop(queue)
        second_pos = next_pos[pos]
        if merges.get((symbols[pos], symbols[second_pos])) is not merge:
            continue
        left = prev_pos[pos]
        merged_id = merge[1]
        right = next_pos[second_pos]
        symbols[pos], symbols[second_pos] = merged_id, _TOMBSTONE
        next_pos[pos], prev_pos[right] = right, pos
        if merge := merges.get((symbols[left], merged_id)):
            heappush(queue, (merge[0], left, merge))
        if merge := merges.get((merged_id, symbols[right])):
            heappush(queue, (merge[0], pos, merge))
    return [symbol for symbol in symbols if symbol != _TOMBSTONE]


class _BoundedCache(dict):
    """Memoization cache for short string keys that evicts all entries when full."""

    def __init__(self, loader: Callable[[str], bytes]):
        super().__init__()
        self._function = loader

    def __missing__(self, key: str) -> bytes:
        value = self._function(key)
        if len(self) >= WORD_CACHE_SIZE:
            self.clear()
        if len(key) <= _MAX_CACHED_WORD_LENGTH:
            self[key] = value
        return value


def _build_byte_alphabet() -> list[str]:
    """Map printable non-space bytes to themselves and other bytes to code points from U+0100."""
    placeholders = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(placeholders)
        for char in characters
    ]


def _has_unassigned_code_point(text: str) -> bool:
    return any(
        unicodedata.category(char) == "Cn"
        for char in set(_NON_LATIN_PATTERN.findall(text))
    )


def _word_pattern(config: dict) -> str:
    """Return the word-matching regex for a byte-level ``pre_tokenizer`` config."""
    match config.get("pretokenizers", [config]):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _DEFAULT_PRETOKENIZER_PATTERN
        case [
            {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"Unsupported split into words: {config}")


def _validate_tokenizer_spec(spec: dict) -> None:
    model_options = (
        "dropout unk_token continuing_subword_prefix byte_fallback ignore_merges"
    )
    token_options = "single_word lstrip rstrip" + " normalized" * bool(
        spec["normalizer"]
    )
    unsupported = [name for name in model_options.split() if spec["model"].get(name)]
    unsupported += [
        name
        for name in token_options.split()
        for token in spec["added_tokens"]
        if token[name]
    ]
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        unsupported.append(spec["decoder"]["type"])
    if unsupported:
        raise ValueError(f"Unsupported tokenizer options: {', '.join(unsupported)}")


class _WorkerCodec:
    """Worker-side BPE codec. Token ids stay packed as bytes until a batch is complete."""

    def __init__(self, spec: dict):
        _validate_tokenizer_spec(spec)
        model = spec["model"]
        self._ids: dict[str, int] = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = {
            (self._ids[left], self._ids[right]): (rank, self._ids[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        tokenizer = tokenizers.Tokenizer.from_str(
            json.dumps(spec | {"model": empty_model})
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._folds = (spec["normalizer"] or {}).get(
            "normalizers"
        ) == _LOWERCASE_NORMALIZERS
        self._word_pattern = regex.compile(_word_pattern(spec["pre_tokenizer"]))
        self._symbols, self._words = _build_byte_alphabet(), _BoundedCache(
            self._encode_word
        )

        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(self._symbols)}
        to_bytes = (
            (lambda token: bytes(map(symbol_to_byte.get, token)))
            if spec["decoder"]
            else str.encode
        )
        id_to_bytes = {
            token_id: to_bytes(token) for token, token_id in self._ids.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special.items()
        }
        self._strings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        )
        self._separator = b"" if spec["decoder"] else b" "

    def _encode_symbols(self, word: str) -> bytes:
        symbols = [*word[:-1], word[-1] + self._word_end]
        symbol_ids = [self._ids[symbol] for symbol in symbols if symbol in self._ids]
        ids = apply_merges(symbol_ids, self._merges)
        return struct.pack(f"<{len(ids)}i", *ids)

    def _encode_word(self, word: str) -> bytes:
        return self._encode_symbols(
            word.encode().decode("latin-1").translate(self._symbols)
        )

    def _encode_plain(self, text: str) -> bytes:
        if self._folds and not _NON_LATIN_PATTERN.search(text):
            text = re.sub("  +", " ", text.replace("\n", " ")).lower()
        else:
            text = self._normalizer.normalize_str(text) if self._normalizer else text
            if _has_unassigned_code_point(text):
                words = self._splitter.pre_tokenize_str(text)
                return b"".join(self._encode_symbols(word) for word, _ in words)
        words = self._word_pattern.findall(text, concurrent=False)
        return b"".join(map(self._words.__getitem__, words))

    def _encode_text(self, text: str) -> bytes:
        return b"".join(
            (
                struct.pack("<i", self._special[segment])
                if index % 2
                else self._encode_plain(segment)
            )
            for index, segment in enumerate(self._special_pattern.split(text))
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        packed = [self._encode_text(text) for text in texts.to_pylist()]
        lengths = np.fromiter(map(len, packed), np.int64) // 4
        return build_list_array(np.frombuffer(b"".join(packed), "<i4"), lengths)

    def decode(self, token_ids: pa.Array) -> pa.Array:
        ids = pc.fill_null(token_ids.flatten(), _TOMBSTONE).to_numpy()
        valid_mask = (ids >= 0) & (ids < len(self._strings))
        row_indices = np.repeat(
            np.arange(len(token_ids)),
            pc.fill_null(pc.list_value_length(token_ids), 0).to_numpy(),
        )
        lengths = np.bincount(row_indices[valid_mask], minlength=len(token_ids))
        joined = pc.binary_join(
            build_list_array(self._strings.take(ids[valid_mask]), lengths),
            self._separator,
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        token_ids = self.encode(texts)
        return build_struct_array(token_ids=token_ids, decoded=self.decode(token_ids))


class BytePairCodec:
    """Column functions for BPE encoding and decoding with the local tokenizer file at ``path``.

    Values are processed independently, so duplicate rows, extra columns and empty tables need no
    special handling. Text is encoded without adding tokens, truncating or padding; a special token
    that appears literally in the text maps to its own id. Null and empty texts yield no ids.
    """

    def __init__(self, spark: SparkSession, path: Location):
        limit_arrow_batch_size(spark)
        with open(path, encoding="utf-8") as file:
            self._shared = broadcast_model(spark, _WorkerCodec(json.load(file)))

    def encode(self, text: Column | str) -> Column:
        """Encode text as an ``array<int>`` of token ids."""
        codec = self._shared
        encode_udf = F.arrow_udf(lambda texts: codec.value.encode(texts), "array<int>")
        return encode_udf(text_or_empty(text))

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids, skipping null and unknown ids. A null array yields an empty string.

        Tokenizers without a decoder cannot restore whitespace, so tokens are joined with spaces.
        """
        codec = self._shared
        return F.arrow_udf(lambda ids: codec.value.decode(ids), "string")(token_ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning a struct of ``token_ids`` and ``decoded``."""
        codec = self._shared
        return_type = "struct<token_ids: array<int>, decoded: string>"
        return F.arrow_udf(lambda texts: codec.value.round_trip(texts), return_type)(
            text_or_empty(text)
        )
