"""Batch word tokenization, with token offsets and features for tagging."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pacegrid.llm.tasks import strings_to_buffers, strings_from_buffers

# Lengths of the prefixes and suffixes used as features in addition to the whole word.
PREFIX_LENGTHS = (3, 4, 5, 6, 7, 8)
SUFFIX_LENGTHS = (4, 6)

_ASCII_ALNUM_MASK = np.array(
    [byte < 128 and chr(byte).isalnum() for byte in range(256)]
)


def _word_byte_mask(data: np.ndarray, non_ascii_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that belong to a Unicode letter, mark or digit."""
    code_points = np.frombuffer(
        data[non_ascii_indices].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    is_word_char = np.array(
        [unicodedata.category(chr(code))[0] in "LMN" for code in distinct], bool
    )
    mask = _ASCII_ALNUM_MASK[data]
    mask[non_ascii_indices] = is_word_char[inverse][
        np.cumsum(data[non_ascii_indices] >= 0xC0) - 1
    ]
    return mask


class TokenBatch:
    """Tokens (runs of letters, marks and digits) from a batch of non-null, valid UTF-8 texts.

    For each token, ``rows`` holds the index of its text and ``words`` its index in ``spellings``.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = strings_to_buffers(pc.binary_replace_slice(texts, 0, 0, " "))
        non_ascii_indices = np.flatnonzero(data >= 0x80)
        boundaries = np.flatnonzero(
            np.diff(
                _word_byte_mask(data, non_ascii_indices), prepend=False, append=False
            )
        )
        segments = strings_from_buffers(data, np.r_[0, boundaries])
        encoded_tokens = segments.take(
            np.arange(1, len(boundaries), 2)
        ).dictionary_encode()
        self.counts = np.diff(np.searchsorted(boundaries[::2], offsets))
        self.rows = np.repeat(np.arange(len(texts)), self.counts)
        self.is_first = np.diff(self.rows, prepend=-1) > 0
        self.words = encoded_tokens.indices.to_numpy()
        self.spellings = encoded_tokens.dictionary
        self._edges = boundaries
        self._text_starts = offsets[:-1] + 1
        self._continuations = non_ascii_indices[data[non_ascii_indices] < 0xC0]

    def features(self) -> list[pa.Array]:
        """Return an array per feature type over ``spellings``: ``<word>``, ``<wor``, ``ord>``."""
        padded = pc.binary_join_element_wise(
            "<", pc.utf8_lower(self.spellings), ">", ""
        )
        prefixes = (
            pc.utf8_slice_codeunits(padded, 0, size + 1) for size in PREFIX_LENGTHS
        )
        suffixes = (
            pc.utf8_slice_codeunits(padded, -size - 1) for size in SUFFIX_LENGTHS
        )
        return [padded, *prefixes, *suffixes]

    def feature_ids(self, vocabulary: pa.Array) -> np.ndarray:
        """Map ``features`` to indices in ``vocabulary``, or to ``len(vocabulary)`` if unknown."""
        features = self.features()
        ids = pc.index_in(pa.concat_arrays(features), vocabulary).fill_null(
            len(vocabulary)
        )
        return ids.to_numpy().reshape(len(features), -1)

    def extents(self, token_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the given tokens' start and end offsets within their texts, in code points."""

        def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(self._continuations, byte_offsets)

        text_starts = to_code_point_offsets(self._text_starts)[self.rows[token_indices]]
        starts = self._edges[2 * token_indices]
        ends = self._edges[2 * token_indices + 1]
        return (
            to_code_point_offsets(starts) - text_starts,
            to_code_point_offsets(ends) - text_starts,
        )
