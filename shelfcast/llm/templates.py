"""Template extraction: replace numbers, names and units with typed placeholders, keeping the originals as slot values."""

from dataclasses import dataclass, field
from enum import IntEnum

import numpy as np
import pyarrow as pa

from shelfcast.llm.arrays import distinct, lookup_sorted, hash_windows, sizes_to_offsets
from shelfcast.llm.words import TokenKind, Tokens

NUMBER_WORDS = """
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen
nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
"""

# Units of length, mass, volume, time, money and proportion. COUNTED_UNITS also match with a plural "s".
COUNTED_UNITS = """
millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile gram kilogram ton tonne ounce
pound milliliter millilitre liter litre pint quart gallon second minute hour day week month year cent dollar euro degree
"""
OTHER_UNITS = "mm cm km inch inches foot feet ft mg kg oz lb lbs ml sec min hr hrs mph kph usd eur gbp yen percent"

# English words that often start a sentence, so they can be capitalised without being names.
FUNCTION_WORDS = """
a after all an and are as at before but by calculate can compute convert define describe did do does each evaluate every
explain find for from given he her his how if in is it its list name of on she simplify since so solve suppose that the
their then there these they this to we what when where which while who why with you
"""

# German articles, including contractions with prepositions. A capitalised word after one is a noun, not a name.
GERMAN_ARTICLES = (
    "der die das dem den des ein eine einem einen einer eines beim im vom zum zur"
)

NOUN_RATIO_THRESHOLD = 0.2
"""A word is not treated as a name if at least this fraction of its occurrences follow one of `GERMAN_ARTICLES`."""

TYPE_MASK = 3
"""Bit mask that extracts the slot type from a slot value."""

_WORD_BITS = 22


class SlotType(IntEnum):
    """The type of a placeholder."""

    NONE = 0
    NUMBER = 1
    UNIT = 2
    NAME = 3


VIEWS = (
    (),
    (SlotType.NUMBER, SlotType.UNIT),
    (SlotType.NUMBER, SlotType.UNIT, SlotType.NAME),
)
"""The slot types replaced in each view: none, all except names (whose detection is case-sensitive), and all."""


@dataclass(frozen=True)
class Lexicon:
    """Lookup table of sorted `hashes` and slot `types` for words whose type can't be inferred from their form.

    `articles` holds sorted article hashes. `nouns` holds the sorted buckets (see `to_word_buckets`) of words that are
    never names.
    """

    hashes: np.ndarray
    types: np.ndarray
    articles: np.ndarray
    nouns: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    @classmethod
    def english(cls) -> "Lexicon":
        units = " ".join(
            [
                COUNTED_UNITS,
                *(f"{unit}s" for unit in COUNTED_UNITS.split()),
                OTHER_UNITS,
            ]
        )
        return cls.of(
            {
                SlotType.NUMBER: NUMBER_WORDS,
                SlotType.UNIT: units,
                SlotType.NONE: FUNCTION_WORDS,
            }
        )

    @classmethod
    def of(
        cls, words_by_type: dict[SlotType, str], articles: str = GERMAN_ARTICLES
    ) -> "Lexicon":
        """Build a lexicon from space-separated words per slot type. Words under `SlotType.NONE` are never names."""
        tokens = Tokens.of(list(words_by_type.values()))
        hashes, first_indices = np.unique(tokens.hashes(), return_index=True)
        types = np.array(list(words_by_type), np.uint8)[tokens.rows[first_indices]]
        return cls(hashes, types, distinct(Tokens.of([articles]).hashes()))


@dataclass(frozen=True)
class TemplateView:
    """Texts as sequences of elements (words and placeholders). Element i covers tokens `bounds[i]:bounds[i + 1]`.

    `places` holds each element's position within its text, numbered as in the last of `VIEWS` so that positions are
    comparable across views.
    """

    values: np.ndarray
    is_placeholder: np.ndarray
    rows: np.ndarray
    bounds: np.ndarray
    places: np.ndarray

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each window of `width` elements that doesn't cross a text boundary."""
        hashes = hash_windows(
            np.where(self.is_placeholder, self.values & TYPE_MASK, self.values), width
        )
        starts = np.flatnonzero(self.rows[: len(hashes)] == self.rows[width - 1 :])
        return starts, hashes[starts]


@dataclass(frozen=True)
class Templates:
    """Per-token hashes (`values`), slot `types` and row indices (`rows`) for a batch of texts.

    `continues` marks tokens that belong to the same name, number or list of numbers as the previous token.
    """

    values: np.ndarray
    types: np.ndarray
    continues: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | list[str], lexicon: Lexicon) -> "Templates":
        tokens = Tokens.of(texts)
        values = tokens.hashes()
        lexicon_idx = lookup_sorted(lexicon.hashes, values)
        capitalised_idx = np.flatnonzero(tokens.is_capitalised)
        conditions = [
            tokens.kinds == TokenKind.NUMBER,
            tokens.kinds == TokenKind.SIGN,
            tokens.is_capitalised,
        ]
        types = np.select(
            conditions, [SlotType.NUMBER, SlotType.UNIT, SlotType.NAME]
        ).astype(np.uint8)
        types[
            capitalised_idx[
                lookup_sorted(lexicon.nouns, to_word_buckets(values[capitalised_idx]))
                >= 0
            ]
        ] = SlotType.NONE
        types[lexicon_idx >= 0] = lexicon.types[lexicon_idx[lexicon_idx >= 0]]
        offsets = sizes_to_offsets(np.bincount(tokens.rows, minlength=len(texts)))
        return cls(
            values, types, _find_continuations(tokens, types), tokens.rows, offsets
        )

    def view(self, slot_types: tuple[SlotType, ...]) -> TemplateView:
        """Return a view that collapses each value of the given slot types into a single placeholder.

        A multi-token name takes its last word as its value, since a capitalised sentence-initial word may have been
        merged into it.
        """
        is_placeholder = np.isin(np.arange(len(SlotType)), slot_types)[self.types]
        bounds = np.append(
            np.flatnonzero(~(is_placeholder & self.continues)), len(self.types)
        )
        starts = bounds[:-1]
        types = self.types[bounds[:-1]]
        merged_hashes = np.where(
            types == SlotType.NAME,
            self.values[bounds[1:] - 1],
            np.add.reduceat(self.values, starts),
        )
        values = np.where(
            is_placeholder[starts],
            merged_hashes << TYPE_MASK.bit_length() | types,
            merged_hashes,
        )
        return TemplateView(
            values,
            is_placeholder[starts],
            self.rows[starts],
            bounds,
            self._places()[starts],
        )

    def _places(self) -> np.ndarray:
        cumulative_elements = sizes_to_offsets(~self.continues)
        return cumulative_elements[1:] - cumulative_elements[self.offsets[self.rows]]


def to_word_buckets(hashes: np.ndarray) -> np.ndarray:
    """Map each word hash to one of about four million buckets, to bound the size of word statistics tables."""
    return (hashes >> 64 - _WORD_BITS).view(np.int64)


def _find_continuations(tokens: Tokens, types: np.ndarray) -> np.ndarray:
    """Flag tokens that continue a name or number after one space or hyphen, or a number after a comma and a space."""
    candidates = 1 + np.flatnonzero(
        (types[1:] == types[:-1])
        & ((types[1:] == SlotType.NAME) | (types[1:] == SlotType.NUMBER))
    )
    candidates = candidates[tokens.rows[candidates] == tokens.rows[candidates - 1]]
    gap_start = tokens.starts[candidates - 1] + tokens.lengths[candidates - 1]
    gap_end = tokens.starts[candidates]
    first_char = tokens.folded[gap_start]
    last_char = tokens.folded[gap_end - 1]
    gap_size = gap_end - gap_start
    is_number_list = (
        (gap_size == 2)
        & (first_char == ord(","))
        & (last_char == ord(" "))
        & (types[candidates] == SlotType.NUMBER)
    )
    continues = np.zeros(len(types), bool)
    continues[candidates] = is_number_list | (gap_size == 1) & (
        (first_char == ord(" ")) | (first_char == ord("-"))
    )
    return continues
