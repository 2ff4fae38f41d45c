"""Tokenization of texts into hashed, case-folded words, numbers and currency or percent signs."""

import unicodedata
from dataclasses import dataclass
from enum import IntEnum

import numpy as np
import pyarrow as pa

from shelfcast.llm.arrays import (
    to_code_points,
    hash_spans,
    find_nonzero_runs,
    find_range_indices,
)

# Kana and Chinese characters are written without spaces, so each character is treated as a separate word.
_CJK_CODE_POINTS = range(0x3040, 0xA000)


class TokenKind(IntEnum):
    """The category of a token or character."""

    NONE = 0
    WORD = 1
    NUMBER = 2
    SIGN = 3


@dataclass(frozen=True)
class Tokens:
    """The tokens of a batch of texts, stored in order as spans over the case-folded characters in `folded`."""

    folded: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray
    kinds: np.ndarray
    is_capitalised: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | list[str]) -> "Tokens":
        """Tokenize non-null texts after NFKC normalization. A period or comma between digits is part of the number."""
        texts = texts if isinstance(texts, list) else texts.to_pylist()
        code_points, offsets = to_code_points(
            [unicodedata.normalize("NFKC", text).replace("ß", "ss") for text in texts]
        )
        kind_table, lowercase_table = _build_character_tables(code_points)
        kinds = kind_table[code_points]
        folded = lowercase_table[code_points]

        separators = (
            np.flatnonzero(
                (code_points[1:-1] == ord(".")) | (code_points[1:-1] == ord(","))
            )
            + 1
        )
        separators = separators[
            (kinds[separators - 1] == TokenKind.NUMBER)
            & (kinds[separators + 1] == TokenKind.NUMBER)
        ]
        kinds[
            separators[
                ~np.isin(separators, offsets) & ~np.isin(separators + 1, offsets)
            ]
        ] = TokenKind.NUMBER

        cjk_idx = np.flatnonzero(
            (code_points >= _CJK_CODE_POINTS.start)
            & (code_points < _CJK_CODE_POINTS.stop)
        )
        starts, lengths = find_nonzero_runs(
            kinds, np.concatenate([offsets, cjk_idx, cjk_idx + 1])
        )
        last_char_idx = starts + lengths - 1
        is_upper = [
            folded[idx] != code_points[idx].astype(folded.dtype)
            for idx in (starts, last_char_idx)
        ]
        return cls(
            folded,
            starts,
            lengths,
            find_range_indices(starts, offsets),
            kinds[starts],
            is_upper[0] & ~is_upper[1],
        )

    def hashes(self) -> np.ndarray:
        """Return a case-insensitive 64-bit hash of each token."""
        return hash_spans(self.folded, self.starts, self.lengths)


def _build_character_tables(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from each observed code point to its token kind and the low 16 bits of its lowercase form."""
    counts = np.bincount(code_points)
    kind_table = np.zeros(len(counts), np.uint8)
    lowercase_table = np.zeros(len(counts), np.uint16)
    for code_point in np.flatnonzero(counts).tolist():
        character = chr(code_point)
        category = unicodedata.category(character)
        if category[0] in "LM":
            kind_table[code_point] = TokenKind.WORD
        elif category[0] == "N":
            kind_table[code_point] = TokenKind.NUMBER
        elif category == "Sc" or character in "%°":
            kind_table[code_point] = TokenKind.SIGN
        lowercase_table[code_point] = ord(character.lower()[0]) & 0xFFFF
    return kind_table, lowercase_table
