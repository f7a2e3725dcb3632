"""Stamp-versioned lookups built from the lines of match files.

Match files map ids to names (ads, sites, operating systems).  They are
versioned by the feed stamp at the end of their name, and a feed line is
decoded only with the files of its own stamp.  For each stamp and kind the
file with the smallest name is used; inside it the header line says where the
id and name columns stand, and a repeated id keeps its last line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.devices import device_class
from adlens.functions.fields import plain_integer, split_plain, stamp_of

# Lookup kinds: (marker in the file name, id column header, name column header).
KINDS: dict[str, tuple[str, str, str]] = {
    "ad": ("AdsMatchfile", "AdID", "AdName"),
    "site": ("SitesMatchfile", "SiteID", "SiteName"),
    "os": ("OSTypeMatchfile", "OSID", "OSName"),
}
KIND_NAMES = tuple(sorted(KINDS))


def kind_of(file_name: Column) -> Column:
    """Lookup kind of a match file by its name marker, or null for other files."""
    result = F.lit(None).cast("string")
    for kind, (marker, _, _) in reversed(list(KINDS.items())):
        result = F.when(file_name.contains(marker), F.lit(kind)).otherwise(result)
    return result


def _header_name(kind: Column, slot: int) -> Column:
    result = F.lit(None).cast("string")
    for name, spec in KINDS.items():
        result = F.when(kind == name, F.lit(spec[slot])).otherwise(result)
    return result


def candidate_files(match_lines: DataFrame) -> DataFrame:
    """Every match file of a known kind: file_name, stamp, kind."""
    return (
        match_lines.select("file_name")
        .distinct()
        .select(
            "file_name",
            stamp_of(F.col("file_name")).alias("stamp"),
            kind_of(F.col("file_name")).alias("kind"),
        )
        .filter(F.col("kind").isNotNull())
    )


def file_choice(match_lines: DataFrame) -> DataFrame:
    """Per stamp and kind, the file used (smallest name) and how many competed."""
    return (
        candidate_files(match_lines)
        .groupBy("stamp", "kind")
        .agg(
            F.min("file_name").alias("file_name"),
            F.countDistinct("file_name").alias("candidates"),
        )
    )


def stamp_kinds(match_lines: DataFrame) -> DataFrame:
    """Per stamp, the sorted lookup kinds that have at least one file."""
    return (
        candidate_files(match_lines)
        .groupBy("stamp")
        .agg(F.array_sort(F.collect_set("kind")).alias("kinds"))
    )


def tagged_lines(match_lines: DataFrame) -> DataFrame:
    """Lines of match files of a known kind, each with its file's stamp and kind."""
    return match_lines.select(
        "*",
        stamp_of(F.col("file_name")).alias("stamp"),
        kind_of(F.col("file_name")).alias("kind"),
    ).filter(F.col("kind").isNotNull())


def chosen_lines(match_lines: DataFrame) -> DataFrame:
    """Tagged lines of the files used for decoding (one file per stamp and kind)."""
    chosen = file_choice(match_lines).select("file_name")
    return tagged_lines(match_lines).join(chosen, "file_name", "left_semi")


def lookup_entries(match_lines: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Data lines of every candidate file as (file_name, stamp, kind, line_no, key_id, value).

    ``lines`` restricts the files read (tagged lines, such as ``chosen_lines``).
    Keys that are not plain integers are dropped; an empty value is null.
    """
    lines = tagged_lines(match_lines) if lines is None else lines
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_name",
        F.array_position(split_plain(F.col("line")), _header_name(F.col("kind"), 1)).alias(
            "key_pos"
        ),
        F.array_position(split_plain(F.col("line")), _header_name(F.col("kind"), 2)).alias(
            "value_pos"
        ),
    )
    fields = split_plain(F.col("line"))

    def field_at(pos: Column) -> Column:
        return F.when(pos > 0, F.coalesce(F.get(fields, (pos - 1).cast("int")), F.lit("")))

    data = lines.filter(F.col("line_no") > 1).join(headers, "file_name")
    key_text = field_at(F.col("key_pos"))
    value_text = field_at(F.col("value_pos"))
    return (
        data.select(
            "file_name",
            "stamp",
            "kind",
            "line_no",
            plain_integer(key_text).alias("key_id"),
            F.when(value_text != "", value_text).alias("value"),
        )
        .filter(F.col("key_id").isNotNull())
    )


def _last_value() -> Column:
    return F.max(F.struct("line_no", "value"))["value"]


def build_lookups(match_lines: DataFrame) -> DataFrame:
    """One current value per (stamp, kind, key_id), from the chosen file of the stamp."""
    return (
        lookup_entries(match_lines, chosen_lines(match_lines))
        .groupBy("stamp", "kind", "key_id", "file_name")
        .agg(_last_value().alias("value"))
        .select("stamp", "kind", "key_id", "value", "file_name")
    )


def repeated_keys(match_lines: DataFrame) -> DataFrame:
    """Ids occurring on two or more data lines of one file, with the winning value."""
    return (
        lookup_entries(match_lines)
        .groupBy("file_name", "key_id")
        .agg(F.count(F.lit(1)).alias("occurrences"), _last_value().alias("current_value"))
        .filter(F.col("occurrences") >= 2)
    )


def name_drift(lookups: DataFrame) -> DataFrame:
    """Ids whose non-null name differs between stamps, with the sorted names."""
    return (
        lookups.filter(F.col("value").isNotNull())
        .groupBy("kind", "key_id")
        .agg(
            F.array_sort(F.collect_set("value")).alias("names"),
            F.countDistinct("stamp").alias("stamps"),
        )
        .filter(F.size("names") >= 2)
    )


def device_class_map(lookups: DataFrame) -> DataFrame:
    """Every OS name of the lookups with its device class (null when unknown)."""
    return (
        lookups.filter((F.col("kind") == "os") & F.col("value").isNotNull())
        .select(F.col("value").alias("os"))
        .distinct()
        .select("os", device_class(F.col("os")).alias("device"))
    )


def kind_lookup(lookups: DataFrame, kind: str, key_name: str, value_name: str) -> DataFrame:
    """The lookup of one kind, renamed for joining: (stamp, key_name, value_name)."""
    return lookups.filter(F.col("kind") == kind).select(
        "stamp", F.col("key_id").alias(key_name), F.col("value").alias(value_name)
    )
