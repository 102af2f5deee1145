"""Byte-level BPE vocabularies loaded from public tokenizer files."""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from sensorlake.llm.arrays import RaggedArray, as_byte_view
from sensorlake.llm.pre_tokens import PreTokenizer

# The split pattern of the GPT-2 family of tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

NO_MERGE = np.iinfo(np.int32).max

# Prefix that distinguishes special tokens from ordinary text. This byte never occurs in UTF-8.
_SPECIAL_TOKEN_MARKER = b"\xff"

# Below this many pairs, a binary search is faster than setting up a hash lookup.
_HASH_LOOKUP_THRESHOLD = 1024


@dataclass(frozen=True)
class MergeTable:
    """Lookup table from token pairs to their merge rank and merged token."""

    pairs: pd.Index
    ranks: np.ndarray
    token_of_rank: np.ndarray

    @staticmethod
    def of(rules: list[tuple[int, int, int]], token_of_rank: list[int]) -> MergeTable:
        """Build a merge table from ``(left token, right token, rank)`` rules."""
        sentinel_rule = (NO_MERGE, NO_MERGE, NO_MERGE)
        left, right, rank = np.array([*sorted(rules), sentinel_rule], np.int64).T
        pairs = pd.Index(left << 32 | right)
        return MergeTable(
            pairs, rank.astype(np.int32), np.array(token_of_rank, np.int32)
        )

    def rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pairs = np.asarray(left, np.int64) << 32 | right
        if len(pairs) >= _HASH_LOOKUP_THRESHOLD:
            return self.ranks[self.pairs.get_indexer(pairs)]
        sorted_pairs = self.pairs.values
        indices = sorted_pairs.searchsorted(pairs)
        return np.where(sorted_pairs[indices] == pairs, self.ranks[indices], NO_MERGE)

    def can_join(self, symbols: np.ndarray) -> np.ndarray:
        """Return a mask over adjacent symbol pairs that is False where no token can span both.

        Spanning a pair requires a merge whose left token ends with the first symbol and whose right
        token starts with the second.
        """
        left, right = np.divmod(self.pairs.values[:-1], 2**32)
        merged = self.token_of_rank[self.ranks[:-1]]
        n_tokens = 1 + max(ids.max(initial=0) for ids in (left, right, merged, symbols))
        first = _find_boundary_symbols(n_tokens, merged, left)
        last = _find_boundary_symbols(n_tokens, merged, right)
        boundary_pairs = np.unique(last[left] << 32 | first[right])
        return pd.Index(last[symbols[:-1]] << 32 | first[symbols[1:]]).isin(
            boundary_pairs
        )

    def in_training_order(self) -> bool:
        """Return True if no merge can produce a pair with a lower rank than its own."""
        rank_by_token = {
            token: rank for rank, token in enumerate(self.token_of_rank.tolist())
        }
        return all(
            rank_by_token.get(operand, -1) < rank
            for pair, rank in zip(self.pairs.tolist(), self.ranks.tolist())
            for operand in divmod(pair, 2**32)
        )


# Applies merges to rows of token ids and returns the merged rows.
Merger = Callable[[RaggedArray, MergeTable], RaggedArray]


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer lookup tables. About the size of the tokenizer file, so they can ship with every task."""

    pre_tokenize: PreTokenizer
    byte_tokens: np.ndarray
    last_byte_tokens: np.ndarray
    merges: MergeTable
    whole_tokens: pa.Table
    token_bytes: pa.Array

    def first_symbols(self, pre_tokens: pa.Array) -> RaggedArray:
        """Return each pre-token's initial symbols: one per byte, or one for a whole-token match."""
        data, offsets = as_byte_view(pre_tokens)
        symbols = RaggedArray(self.byte_tokens[data], offsets)
        last_idx = offsets[1:] - 1
        match_idx = pc.index_in(pre_tokens, self.whole_tokens["bytes"])
        whole_ids = self.whole_tokens["token"].take(match_idx).fill_null(-1).to_numpy()
        symbols.values[last_idx] = np.where(
            whole_ids < 0, self.last_byte_tokens[data[last_idx]], whole_ids
        )
        keep_mask = np.repeat(whole_ids < 0, symbols.lengths)
        keep_mask[last_idx] = True
        return symbols.where(keep_mask)

    def encode(self, texts: pa.Array, merger: Merger) -> RaggedArray:
        """Return the token ids of each text. Each distinct pre-token is merged only once."""
        pre_tokens, pre_token_indices = self.pre_tokenize(texts)
        return pre_token_indices.expand(
            merger(self.first_symbols(pre_tokens), self.merges)
        )


def select_non_overlapping(overlaps_previous: np.ndarray) -> np.ndarray:
    """Select the first, third, ... pair of each run, since overlapping pairs merge left to right."""
    indices = np.arange(len(overlaps_previous))
    return (
        indices - np.maximum.accumulate(np.where(overlaps_previous, 0, indices))
    ) & 1 == 0


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name)


def read_rank_file(path: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Load a ``.tiktoken`` file.

    Two tokens merge if their concatenation is also a token, whose id is the merge rank.
    """
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    ids = {base64.b64decode(token): int(rank) for token, rank in lines}
    rules = [
        (ids[token[:i]], ids[token[i:]], rank)
        for token, rank in ids.items()
        for i in range(1, len(token))
        if token[:i] in ids and token[i:] in ids
    ]
    splitter = Split(Regex(pattern), "removed", invert=True)

    def split(text: str) -> list[bytes]:
        return [part.encode() for part, _ in splitter.pre_tokenize_str(text)]

    byte_tokens = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
    return Vocabulary(
        pre_tokenize=PreTokenizer(split),
        byte_tokens=byte_tokens,
        last_byte_tokens=byte_tokens,
        merges=MergeTable.of(rules, list(range(max(ids.values()) + 1))),
        whole_tokens=_build_token_table(ids),
        token_bytes=_index_tokens_by_id(ids),
    )


def read_tokenizer_json(path: str | Path) -> Vocabulary:
    """Load a byte-level BPE file in the ``tokenizers`` format, with an optional end-of-word suffix.

    The library is used only for normalization and pre-tokenization. Matching its default behaviour,
    special tokens are recognized wherever their text occurs.
    """
    spec = json.loads(Path(path).read_bytes())
    _check_supported(spec)
    model = spec["model"]
    vocab = model["vocab"]
    ids = {_token_to_bytes(text): token for text, token in vocab.items()}
    word_suffix = (model.get("end_of_word_suffix") or "").encode()
    pairs = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    special_tokens = {
        token["content"].encode(): token["id"] for token in spec["added_tokens"]
    }
    return Vocabulary(
        pre_tokenize=PreTokenizer(_make_library_splitter(spec), list(special_tokens)),
        byte_tokens=np.array([ids[bytes([byte])] for byte in range(256)], np.int32),
        last_byte_tokens=np.array(
            [ids[bytes([byte]) + word_suffix] for byte in range(256)], np.int32
        ),
        merges=MergeTable.of(
            [
                (vocab[left], vocab[right], rank)
                for rank, (left, right) in enumerate(pairs)
            ],
            [vocab[left + right] for left, right in pairs],
        ),
        whole_tokens=_build_token_table(
            {
                _SPECIAL_TOKEN_MARKER + text: token
                for text, token in special_tokens.items()
            }
        ),
        token_bytes=_index_tokens_by_id(ids | special_tokens),
    )


def _find_boundary_symbols(
    n_tokens: int, merged: np.ndarray, operands: np.ndarray
) -> np.ndarray:
    """Return each token's first or last base symbol, given the merges' left or right ``operands``.

    If two merges that produce the same token disagree, all tokens get the same boundary symbol.
    """
    boundary = np.arange(n_tokens, dtype=np.int64)
    boundary[merged] = operands
    for _ in range(len(boundary).bit_length()):
        boundary = boundary[boundary]
    return (
        boundary
        if (boundary[merged] == boundary[operands]).all()
        else np.zeros_like(boundary)
    )


def _check_supported(spec: dict) -> None:
    if spec["model"]["type"] != "BPE" or "ByteLevel" not in json.dumps(
        spec["pre_tokenizer"]
    ):
        raise ValueError("only byte-level BPE tokenizers are supported")
    options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    options += ("single_word", "lstrip", "rstrip", "normalized")
    sections = (spec["model"], *spec["added_tokens"])
    if unsupported := [
        name for name in options if any(section.get(name) for section in sections)
    ]:
        raise ValueError(f"unsupported tokenizer options: {', '.join(unsupported)}")


def _make_library_splitter(spec: dict) -> Callable[[str], list[bytes]]:
    empty_model = {
        "model": {"type": "BPE", "vocab": {}, "merges": []},
        "added_tokens": [],
    }
    tokenizer = Tokenizer.from_str(json.dumps(spec | empty_model))
    special_tokens = sorted(
        (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
    )
    special_pattern = re.compile(
        f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
    )

    def split_ordinary(text: str) -> list[bytes]:
        if (normalizer := tokenizer.normalizer) is not None:
            text = normalizer.normalize_str(text)
        return [
            _token_to_bytes(part)
            for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]

    def split(text: str) -> list[bytes]:
        pre_tokens = []
        for i, part in enumerate(special_pattern.split(text)):
            pre_tokens += (
                [_SPECIAL_TOKEN_MARKER + part.encode()]
                if i % 2
                else split_ordinary(part)
            )
        return pre_tokens

    return split


# Byte-level files encode visible Latin-1 bytes as themselves and the rest as code points from 256 up.
_NON_PRINTABLE_BYTE_MAP = dict(
    enumerate(
        (byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()), 256
    )
)


def _token_to_bytes(token: str) -> bytes:
    return (
        token if token.isascii() else token.translate(_NON_PRINTABLE_BYTE_MAP)
    ).encode("latin-1")


def _build_token_table(ids: dict[bytes, int]) -> pa.Table:
    texts = pa.array(list(ids), pa.large_binary())
    tokens = pa.array(list(ids.values()), pa.int32())
    return pa.table({"bytes": texts, "token": tokens})


def _index_tokens_by_id(ids: dict[bytes, int]) -> pa.Array:
    tokens = {token: text for text, token in ids.items()}
    return pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())
