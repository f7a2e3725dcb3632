"""CTR reports over a folder of tables (exposures and campaigns).

Each job takes ``(spark, root)`` where ``root`` holds ``<table>.parquet``
folders, and returns a lazy DataFrame.  The SQL constants state the same
results in plain SQL over the tables; the test suite runs them in DuckDB and
compares.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import audits, ctr, selection
from adlens.session import new_run_folder
from adlens.sources.catalog import Warehouse
from adlens.sources.tables import Tables

# The standard report selection: every campaign of the automobile vertical.
AUTOMOBILE = ("automobile",)
# Groups need strictly more rows than this to report a CTR.
MIN_IMPRESSIONS = 5

# A multi-list campaign selection: spring automobile flights of two years.
SPRING_AUTOMOBILE_SELECTION = {
    "ontologies": ("automobile",),
    "names": ("quillon-spring-drive", "quillon-always-on", "marrent-fall-launch", "tavossa-holiday"),
    "years": (2023, 2024),
    "months": (1, 2, 3, 4, 5, 6),
}


def selected_exposures(spark: SparkSession, root: str, ontologies=AUTOMOBILE) -> DataFrame:
    t = Tables(spark, root)
    return selection.campaign_exposures(t.exposures, t.campaigns, ontologies=ontologies)


def ctr_report(
    spark: SparkSession,
    root: str,
    dimensions: Sequence[str],
    *,
    ontologies=AUTOMOBILE,
    min_impressions: int = MIN_IMPRESSIONS,
) -> DataFrame:
    """CTR per ad and ``dimensions`` over the selected campaigns, thresholded."""
    dims = ctr.validate_dimensions(dimensions)
    return ctr.aggregate_ctr(selected_exposures(spark, root, ontologies), dims, min_impressions)


def ctr_by_ad(spark, root):
    return ctr_report(spark, root, [])


def ctr_by_publisher(spark, root):
    return ctr_report(spark, root, ["publisher"])


def ctr_by_os(spark, root):
    return ctr_report(spark, root, ["os"])


def ctr_by_device(spark, root):
    return ctr_report(spark, root, ["device"])


def ctr_by_hour(spark, root):
    return ctr_report(spark, root, ["event_hour"])


def ctr_by_hour_publisher(spark, root):
    return ctr_report(spark, root, ["event_hour", "publisher"])


def ctr_by_hour_os(spark, root):
    return ctr_report(spark, root, ["event_hour", "os"])


def ctr_by_hour_device(spark, root):
    return ctr_report(spark, root, ["event_hour", "device"])


def ctr_by_hour_publisher_os(spark, root):
    return ctr_report(spark, root, ["event_hour", "publisher", "os"])


def ctr_by_hour_publisher_device(spark, root):
    return ctr_report(spark, root, ["event_hour", "publisher", "device"])


def ctr_by_all_dimensions(spark, root):
    return ctr_report(spark, root, ["publisher", "event_hour", "os", "device"])


def ctr_group_support(spark, root):
    """Impressions, clicks and CTR per ad, hour, publisher and device, unthresholded."""
    return ctr.ctr_support(
        selected_exposures(spark, root), ["event_hour", "publisher", "device"]
    )


def daily_exposure_volume(spark, root):
    return ctr.daily_volume(Tables(spark, root).exposures)


def ctr_by_design_attributes(spark, root):
    return ctr.ctr_by_design(Tables(spark, root).exposures)


def ad_name_attributes(spark, root):
    return ctr.name_attributes(Tables(spark, root).exposures, "ad_name")


def select_campaigns(spark, root):
    return selection.select_campaigns(Tables(spark, root).campaigns, **SPRING_AUTOMOBILE_SELECTION)


def select_banner_roots(spark, root):
    return selection.select_banner_roots(
        Tables(spark, root).campaigns, **SPRING_AUTOMOBILE_SELECTION
    )


def campaign_exposures(spark, root):
    return selected_exposures(spark, root)


def repeated_exposure_events(spark, root):
    return audits.repeated_events(Tables(spark, root).exposures)


def late_exposures(spark, root):
    t = Tables(spark, root)
    return audits.late_exposures(t.exposures, t.campaigns)


def orphan_exposures(spark, root):
    t = Tables(spark, root)
    return audits.orphan_exposures(t.exposures, t.campaigns)


def register_campaigns(spark, root, warehouse: str | None = None):
    """Write the campaign catalog, one row for each natural key, and return it with the registrations."""
    catalog = audits.campaign_catalog(Tables(spark, root).campaigns)
    Warehouse(spark, warehouse or new_run_folder(spark, "warehouse")).register_campaigns(catalog)
    return catalog


# ---------------------------------------------------------------------------
# The same results in SQL, over views named after the tables.

_SELECTED = (
    "SELECT * FROM exposures WHERE monthly_campaign_id IN "
    "(SELECT id FROM campaigns WHERE ontology = 'automobile')"
)


def _ctr_sql(dims: Sequence[str]) -> str:
    keys = ", ".join(["ad_name", *dims])
    return (
        f"SELECT {keys}, CAST(sum(click) AS DOUBLE) / count(*) AS ctr "
        f"FROM ({_SELECTED}) e GROUP BY {keys} HAVING count(*) > 5"
    )


CTR_BY_AD_SQL = _ctr_sql([])
CTR_BY_PUBLISHER_SQL = _ctr_sql(["publisher"])
CTR_BY_OS_SQL = _ctr_sql(["os"])
CTR_BY_DEVICE_SQL = _ctr_sql(["device"])
CTR_BY_HOUR_SQL = _ctr_sql(["event_hour"])
CTR_BY_HOUR_PUBLISHER_SQL = _ctr_sql(["event_hour", "publisher"])
CTR_BY_HOUR_OS_SQL = _ctr_sql(["event_hour", "os"])
CTR_BY_HOUR_DEVICE_SQL = _ctr_sql(["event_hour", "device"])
CTR_BY_HOUR_PUBLISHER_OS_SQL = _ctr_sql(["event_hour", "publisher", "os"])
CTR_BY_HOUR_PUBLISHER_DEVICE_SQL = _ctr_sql(["event_hour", "publisher", "device"])
CTR_BY_ALL_DIMENSIONS_SQL = _ctr_sql(["publisher", "event_hour", "os", "device"])

CTR_GROUP_SUPPORT_SQL = f"""
SELECT ad_name, event_hour, publisher, device,
       count(*) AS impressions, CAST(sum(click) AS BIGINT) AS clicks,
       CAST(sum(click) AS DOUBLE) / count(*) AS ctr
FROM ({_SELECTED}) e
GROUP BY ad_name, event_hour, publisher, device
"""

DAILY_EXPOSURE_VOLUME_SQL = """
SELECT monthly_campaign_id, substring(event_date, 1, 10) AS event_day,
       count(*) AS exposures, CAST(sum(click) AS BIGINT) AS clicks
FROM exposures WHERE monthly_campaign_id IS NOT NULL
GROUP BY 1, 2
"""

SELECT_CAMPAIGNS_SQL = """
SELECT id FROM campaigns
WHERE ontology IN ('automobile')
  AND name IN ('quillon-spring-drive', 'quillon-always-on', 'marrent-fall-launch', 'tavossa-holiday')
  AND year IN (2023, 2024) AND month IN (1, 2, 3, 4, 5, 6)
"""

SELECT_BANNER_ROOTS_SQL = """
SELECT id, banner_root FROM campaigns
WHERE ontology IN ('automobile')
  AND name IN ('quillon-spring-drive', 'quillon-always-on', 'marrent-fall-launch', 'tavossa-holiday')
  AND year IN (2023, 2024) AND month IN (1, 2, 3, 4, 5, 6)
"""

CAMPAIGN_EXPOSURES_SQL = _SELECTED

REPEATED_EXPOSURE_EVENTS_SQL = """
SELECT ad_name, publisher, os, device, event_date, event_hour, click,
       monthly_campaign_id, source_file, count(*) AS copies
FROM exposures
GROUP BY ad_name, publisher, os, device, event_date, event_hour, click,
         monthly_campaign_id, source_file
HAVING count(*) >= 2
"""

LATE_EXPOSURES_SQL = """
SELECT e.id, e.monthly_campaign_id, e.event_date,
       substring(e.event_date, 1, 7) AS event_month,
       printf('%04d-%02d', c.year, c.month) AS campaign_month
FROM exposures e JOIN campaigns c ON c.id = e.monthly_campaign_id
WHERE substring(e.event_date, 1, 7) IS DISTINCT FROM printf('%04d-%02d', c.year, c.month)
"""

ORPHAN_EXPOSURES_SQL = """
SELECT monthly_campaign_id, count(*) AS exposures, CAST(sum(click) AS BIGINT) AS clicks
FROM exposures e
WHERE NOT EXISTS (SELECT 1 FROM campaigns c WHERE c.id = e.monthly_campaign_id)
GROUP BY monthly_campaign_id
"""

REGISTER_CAMPAIGNS_SQL = """
SELECT ontology, name, month, year, min(id) AS id,
       arg_min(banner_root, id) AS banner_root, count(*) AS registrations
FROM campaigns GROUP BY ontology, name, month, year
"""

_ATTRIBUTES_SQL = """
CASE WHEN regexp_matches({n}, '([0-9]{{4}}[-_])([0-9][-_][0-9]{{2}})')
     THEN replace(regexp_extract({n}, '([0-9]{{4}}[-_])([0-9][-_][0-9]{{2}})', 1) || '0'
                  || regexp_extract({n}, '([0-9]{{4}}[-_])([0-9][-_][0-9]{{2}})', 2), '_', '-')
     ELSE replace(regexp_extract({n}, '[0-9]{{4}}[-_][0-9]{{2}}[-_][0-9]{{2}}', 0), '_', '-')
END AS date,
regexp_extract({n}, 'RED|WHITE|GRAY|BLUE|GREEN', 0) AS color,
CASE WHEN contains({n}, 'ORVANTA X4') THEN 'ORVANTA X4'
     ELSE regexp_extract({n}, 'ORVANTA|KESTRA|KESTRELLA|LUMIO', 0) END AS model,
lower(regexp_extract({n}, '([0-9]+)[xX]([0-9]+)', 0)) AS size,
regexp_extract({n}, '([0-9]+)[xX]([0-9]+)', 1) AS height,
regexp_extract({n}, '([0-9]+)[xX]([0-9]+)', 2) AS width
"""

AD_NAME_ATTRIBUTES_SQL = f"""
SELECT ad_name, size, height, width, date, color, model FROM (
  SELECT ad_name, {_ATTRIBUTES_SQL.format(n="ad_name")}
  FROM (SELECT DISTINCT ad_name FROM exposures WHERE ad_name IS NOT NULL))
"""

CTR_BY_DESIGN_ATTRIBUTES_SQL = f"""
SELECT model, color, size, count(*) AS impressions, CAST(sum(click) AS BIGINT) AS clicks,
       CAST(sum(click) AS DOUBLE) / count(*) AS ctr, count(DISTINCT ad_name) AS ads
FROM (SELECT ad_name, click, {_ATTRIBUTES_SQL.format(n="ad_name")} FROM exposures)
GROUP BY model, color, size
"""
