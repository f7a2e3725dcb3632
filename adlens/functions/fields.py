"""Column expressions for the delimited text of feeds and lookup files.

Feeds separate fields with the DEL byte (U+007F) and quote fields CSV-style
with '"', doubling a quote inside a quoted field.  The splitter below does that
tokenisation with one JVM regular expression per line, so parsing stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "\x7f"

# One field: a quoted run (which may hold separators and doubled quotes) or
# any text up to the next separator.  Every match starts at a separator, so
# a separator is prepended to the line.  The possessive runs keep the matcher from
# recursing once per character, which long quoted fields would not survive.
_FIELD_PATTERN = SEPARATOR + '("[^"]*+(?:""[^"]*+)*+"|[^' + SEPARATOR + "]*)"

PLAIN_INTEGER = r"\A-?[0-9]+\z"


def _unquote(token: Column) -> Column:
    quoted = token.startswith('"') & token.endswith('"') & (F.length(token) >= 2)
    inner = token.substr(F.lit(2), F.length(token) - 2)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(token)


def split_quoted(text: Column) -> Column:
    """Split a DEL-separated line with CSV quoting into an array of fields."""
    raw = F.regexp_extract_all(F.concat(F.lit(SEPARATOR), text), F.lit(_FIELD_PATTERN), 1)
    return F.transform(raw, _unquote)


def split_plain(text: Column) -> Column:
    """Split a DEL-separated line that uses no quoting (lookup files)."""
    return F.split(text, SEPARATOR, -1)


def plain_integer(field: Column, type_name: str = "bigint") -> Column:
    """The field's integer value when it is a plain base-10 integer, else null."""
    return F.when(field.rlike(PLAIN_INTEGER), field.try_cast(type_name))


def stamp_of(file_name: Column) -> Column:
    """Feed stamp of a file: the text after its last '_', such as '2023031305.txt'."""
    return F.substring_index(file_name, "_", -1)


def hour_of(event_date: Column) -> Column:
    """Hour of day written at characters 12-13 of an event date, or null.

    The date is text and is never parsed as a timestamp, so no time zone can
    move the hour.
    """
    two = F.substring(event_date, 12, 2)
    hour = F.when(two.rlike("^[0-9]{2}$"), two.cast("int"))
    return F.when(hour.between(0, 23), hour)
