"""Parse CSV text into records and fields, for files that Spark can't read as one table because their headers differ.

Fields are delimited by commas and records by LF or CRLF. Quoted fields may contain both, and escape a double quote by
doubling it. A quote only opens a quoted field if it is the field's first character and has a matching closing quote.
Whitespace is not trimmed.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long records.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_RECORD_PATTERN = rf'(?!\A\uFEFF)(?:[^"\r\n]++|(?<=[,\n]|\A|\A\uFEFF){_QUOTED_PATTERN}|"++|\r(?!\n))++'
_FIELD_PATTERN = rf",((?:{_QUOTED_PATTERN})?+[^,]*+)"


def split_records(text: Column) -> Column:
    """Split a file's contents into records, skipping the byte-order mark and empty lines."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quoted_fields = regexp_extract_all(concat(lit(","), record), lit(_FIELD_PATTERN), 1)
    return when(record.contains('"'), quoted_fields).otherwise(split(record, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(field)


def parse_header(record: Column) -> Column:
    """Parse a header record into column names."""
    return transform(split_fields(record), unquote)
