"""Creative attributes parsed out of ad names and banner folder names.

Ad names and banner folders carry the same facts in loosely different
spellings, such as ``ORVANTA X4 GRAY 728X90 2023_8_18`` and
``QUILLON_ORVANTA X4_GRAY_728x90_2023-08-18_V1``.  Each attribute is the
leftmost case-sensitive substring match (no word boundaries) and is the empty
string on a miss, so two names without an attribute agree on it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

ATTRIBUTES = ("size", "height", "width", "date", "color", "model")
MATCH_KEYS = ("date", "color", "model", "height", "width")


@dataclass(frozen=True)
class NameVocabulary:
    """Words the parser looks for.

    ``priority_models`` are tried first, anywhere in the name; otherwise the
    leftmost of ``models`` wins.
    """

    colors: tuple[str, ...] = ("RED", "WHITE", "GRAY", "BLUE", "GREEN")
    models: tuple[str, ...] = ("ORVANTA", "KESTRA", "KESTRELLA", "LUMIO")
    priority_models: tuple[str, ...] = ("ORVANTA X4",)


DEFAULT_VOCABULARY = NameVocabulary()

_SIZE = r"([0-9]+)[xX]([0-9]+)"
_DATE_SHORT_MONTH = r"([0-9]{4}[-_])([0-9][-_][0-9]{2})"
_DATE_LONG_MONTH = r"[0-9]{4}[-_][0-9]{2}[-_][0-9]{2}"


def _alternation(words: tuple[str, ...]) -> str:
    return "|".join(r"\Q" + w + r"\E" for w in words)


def _leftmost(name: Column, pattern: str, group: int = 0) -> Column:
    return F.coalesce(F.regexp_extract(name, pattern, group), F.lit(""))


def size_of(name: Column) -> Column:
    """First ``<digits>x<digits>`` run, with 'X' lowered."""
    return F.lower(_leftmost(name, _SIZE, 0))


def height_of(name: Column) -> Column:
    """First number of the size, as text."""
    return _leftmost(name, _SIZE, 1)


def width_of(name: Column) -> Column:
    """Second number of the size, as text."""
    return _leftmost(name, _SIZE, 2)


def date_of(name: Column) -> Column:
    """Design date as ``YYYY-MM-DD``; a one-digit month anywhere wins and is padded.

    No calendar check is made.
    """
    short_found = name.rlike(_DATE_SHORT_MONTH)
    padded = F.concat(
        F.regexp_extract(name, _DATE_SHORT_MONTH, 1),
        F.lit("0"),
        F.regexp_extract(name, _DATE_SHORT_MONTH, 2),
    )
    raw = F.when(short_found, padded).otherwise(_leftmost(name, _DATE_LONG_MONTH))
    return F.coalesce(F.translate(raw, "_", "-"), F.lit(""))


def color_of(name: Column, vocabulary: NameVocabulary = DEFAULT_VOCABULARY) -> Column:
    """Leftmost color word of the vocabulary."""
    return _leftmost(name, _alternation(vocabulary.colors))


def model_of(name: Column, vocabulary: NameVocabulary = DEFAULT_VOCABULARY) -> Column:
    """Product model: a priority model anywhere, else the leftmost model word."""
    result = _leftmost(name, _alternation(vocabulary.models))
    for word in reversed(vocabulary.priority_models):
        result = F.when(name.contains(word), F.lit(word)).otherwise(result)
    return result


def attribute_columns(
    name: Column, vocabulary: NameVocabulary = DEFAULT_VOCABULARY
) -> dict[str, Column]:
    """All six attributes of a name column, keyed by attribute."""
    return {
        "size": size_of(name),
        "height": height_of(name),
        "width": width_of(name),
        "date": date_of(name),
        "color": color_of(name, vocabulary),
        "model": model_of(name, vocabulary),
    }
