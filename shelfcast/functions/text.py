"""Column expressions for tokenization, n-grams, composite keys and strict numeric parsing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract_all,
    size,
    split,
    when,
)

from shelfcast.functions.numbers import finite_or_null

# A token is two or more Unicode letters, numbers or underscores.
_WORD_CHARACTER = r"[\p{L}\p{N}_]"
TOKEN_PATTERN = _WORD_CHARACTER + "{2,}+"

DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def tokens(text: Column) -> Column:
    """Lowercase the text and return its tokens in order."""
    return regexp_extract_all(lower(text), lit(TOKEN_PATTERN), 0)


def split_text_chunks(text: Column, chunk_size: int, overlap: int) -> Column:
    """Lowercase the text and split it at word boundaries into chunks of about `chunk_size` characters.

    Each chunk is a struct of `text` and `following`, a lookahead through the next `overlap` tokens at any distance.
    """
    pattern = lit(
        f"(?s).{{1,{chunk_size}}}+{_WORD_CHARACTER}*+(?=((?:.*?{TOKEN_PATTERN}){{0,{overlap}}}))"
    )
    lowercased = lower(text)
    return arrays_zip(
        regexp_extract_all(lowercased, pattern, 0).alias("text"),
        regexp_extract_all(lowercased, pattern, 1).alias("following"),
    )


def ngram_order(term: Column) -> Column:
    """Return the number of tokens in a term."""
    return size(split(term, " "))


def interaction_key(*parts: Column, missing: str | None = None) -> Column:
    """Concatenate the parts with `_`. A null part is replaced with `missing` if given, and otherwise nulls the key."""
    strings = [coalesce(part.cast("string"), lit(missing)) for part in parts]
    return concat(strings[0], *(concat(lit("_"), text) for text in strings[1:]))


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse digits with an optional sign as an integer. Return null if the text is malformed or out of range."""
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse `text` as a finite double, or return null. A plain cast would also accept `1d`, ` 1` and `Infinity`."""
    return when(
        text.rlike(rf"\A{DECIMAL_PATTERN}\z"), finite_or_null(text.try_cast("double"))
    )
