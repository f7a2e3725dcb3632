"""Campaign selection and the exposures of selected campaigns.

A selection ANDs up to four value lists (ontology, name, year, month), each
compared exactly.  ``None`` leaves a column unconstrained; an empty list
selects nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _as_ints(values: Iterable) -> list[int]:
    return [int(v) for v in values]


def campaign_filter(
    *,
    ontologies: Iterable[str] | None = None,
    names: Iterable[str] | None = None,
    years: Iterable[int | str] | None = None,
    months: Iterable[int | str] | None = None,
):
    """Boolean column selecting campaigns rows; years and months may be given as text."""
    condition = F.lit(True)
    for column, values, convert in (
        ("ontology", ontologies, list),
        ("name", names, list),
        ("year", years, _as_ints),
        ("month", months, _as_ints),
    ):
        if values is None:
            continue
        values = convert(values)
        condition = condition & (F.col(column).isin(values) if values else F.lit(False))
    return condition


def select_campaigns(campaigns: DataFrame, **selection) -> DataFrame:
    """Ids of the selected campaigns rows; a key registered twice gives both ids."""
    return campaigns.filter(campaign_filter(**selection)).select("id")


def select_banner_roots(campaigns: DataFrame, **selection) -> DataFrame:
    """Id and banner root of every selected campaign, roots not deduplicated."""
    return campaigns.filter(campaign_filter(**selection)).select("id", "banner_root")


def campaign_exposures(exposures: DataFrame, campaigns: DataFrame, **selection) -> DataFrame:
    """Exposures whose campaign is selected; null or unknown campaigns are out.

    A semi join keeps exposures rows unchanged; the campaigns side is tiny, so
    AQE broadcasts it after measuring it, and a campaign-partitioned exposures
    table is pruned to the selected partitions.
    """
    ids = select_campaigns(campaigns, **selection)
    return exposures.join(
        ids, exposures["monthly_campaign_id"] == ids["id"], "left_semi"
    )
