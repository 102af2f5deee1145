"""Split batches of texts into *pre-tokens*: spans whose boundaries BPE merges never cross.

The tokenizer's normalizer and split pattern define the pre-tokens, but they are slow. Texts are
therefore first split at the word boundaries common to all such patterns, and each distinct piece is
processed once. A plain word is a single pre-token; only the other pieces go through the pattern.
"""

import string
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sensorlake.llm.arrays import RaggedArray, as_byte_view, dictionary_encode

# Possible leading bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"

# Uppercase followed by lowercase Latin-1 or Russian letters, which normalization leaves unchanged.
_PLAIN_WORD_PATTERN = "^ ?[A-ZÀ-ÖØ-ÞА-Я]*[A-ZÀ-ÖØ-ÞА-Яa-zß-öø-ÿа-я][a-zß-öø-ÿа-я]*$"

# Covers every kind of split boundary; used to check that a tokenizer is compatible.
_PROBE_TEXT = "It's a,   1234.\n B\t 's É (c) ÜBERmäßig!? x-ray.\nЁж\n\nда  "


class PreTokenizer:
    """Applies ``split_fn``, which returns one text's pre-tokens as bytes, to arrays of texts."""

    def __init__(
        self,
        split_fn: Callable[[str], list[bytes]],
        special_tokens: Sequence[bytes] = (),
    ):
        self._split = split_fn
        probe_word = b"".join(split_fn(" A"))
        self._drops_space = not probe_word.startswith(b" ")
        self._lowers = probe_word.endswith(b"a")
        reserved_bytes = set(b"".join(special_tokens))
        self._begins_word = ~_byte_set(
            [*_WHITESPACE_LEAD_BYTES, *(token[0] for token in special_tokens)]
        )
        self._ends_word = _byte_set(
            set(string.punctuation.encode()) - set(b"'") - reserved_bytes
        )

        unique_tokens, token_ids = self(pa.array([_PROBE_TEXT]))
        if reserved_bytes & set(b" \n") or unique_tokens.take(
            token_ids.values
        ).to_pylist() != split_fn(_PROBE_TEXT):
            raise ValueError(
                "the tokenizer must split at spaces, line breaks and punctuation"
            )

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
        """Return the distinct pre-tokens of ``texts``, and each text as indices into them."""
        pieces, text_pieces = self._cut(texts)
        is_plain = pc.match_substring_regex(pieces, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_words = pieces.filter(is_plain)
        plain_words = (
            pc.ascii_ltrim_whitespace(plain_words) if self._drops_space else plain_words
        )
        plain_words = pc.utf8_lower(plain_words) if self._lowers else plain_words

        split_tokens = []
        token_counts = [1] * len(plain_words)
        for tokens in map(
            self._split, pieces.filter(~is_plain).to_numpy(zero_copy_only=False)
        ):
            split_tokens += tokens
            token_counts.append(len(tokens))
        binary_type = pa.large_binary()
        unique_tokens, token_ids = dictionary_encode(
            pa.concat_arrays(
                [plain_words.cast(binary_type), pa.array(split_tokens, binary_type)]
            )
        )

        piece_to_row = (
            np.where(
                is_plain, is_plain.cumsum(), len(plain_words) + (~is_plain).cumsum()
            )
            - 1
        )
        row_indices = RaggedArray(piece_to_row[text_pieces.values], text_pieces.offsets)
        return unique_tokens, row_indices.expand(
            RaggedArray.of_lengths(token_ids, token_counts)
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
        """Split at the space before a word, at punctuation after it, and after a single newline."""
        data, text_offsets = as_byte_view(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces] = self._begins_word[data[spaces + 1]]
        is_boundary[text_offsets - 1] = False
        punctuation = np.flatnonzero(self._ends_word[data])
        is_boundary[punctuation] = _IS_LETTER[data[punctuation - 1]]
        newlines = np.flatnonzero(data[:-1] == ord("\n"))
        is_boundary[newlines + 1] |= (
            _IS_VISIBLE[data[newlines - 1]] & _IS_LETTER[data[newlines + 1]]
        )
        is_boundary[text_offsets] = True

        boundaries = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(boundaries), pa.py_buffer(data)
        pieces, piece_ids = dictionary_encode(
            pa.LargeStringArray.from_buffers(len(boundaries) - 1, *buffers)
        )
        return pieces, RaggedArray(piece_ids, boundaries.searchsorted(text_offsets))


def _byte_set(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_LETTER = _byte_set(string.ascii_letters.encode())
_IS_VISIBLE = _byte_set(range(ord("!"), ord("~") + 1))
