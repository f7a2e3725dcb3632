"""CTR reports and exposure audits against their SQL statements, run in DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from adlens.operators import ctr, selection
from adlens.plans import ctr as plans
from comparing import assert_same_rows

CASES = [
    ("ctr_by_ad", plans.CTR_BY_AD_SQL),
    ("ctr_by_publisher", plans.CTR_BY_PUBLISHER_SQL),
    ("ctr_by_os", plans.CTR_BY_OS_SQL),
    ("ctr_by_device", plans.CTR_BY_DEVICE_SQL),
    ("ctr_by_hour", plans.CTR_BY_HOUR_SQL),
    ("ctr_by_hour_publisher", plans.CTR_BY_HOUR_PUBLISHER_SQL),
    ("ctr_by_hour_os", plans.CTR_BY_HOUR_OS_SQL),
    ("ctr_by_hour_device", plans.CTR_BY_HOUR_DEVICE_SQL),
    ("ctr_by_hour_publisher_os", plans.CTR_BY_HOUR_PUBLISHER_OS_SQL),
    ("ctr_by_hour_publisher_device", plans.CTR_BY_HOUR_PUBLISHER_DEVICE_SQL),
    ("ctr_by_all_dimensions", plans.CTR_BY_ALL_DIMENSIONS_SQL),
    ("ctr_group_support", plans.CTR_GROUP_SUPPORT_SQL),
    ("daily_exposure_volume", plans.DAILY_EXPOSURE_VOLUME_SQL),
    ("ctr_by_design_attributes", plans.CTR_BY_DESIGN_ATTRIBUTES_SQL),
    ("ad_name_attributes", plans.AD_NAME_ATTRIBUTES_SQL),
    ("select_campaigns", plans.SELECT_CAMPAIGNS_SQL),
    ("select_banner_roots", plans.SELECT_BANNER_ROOTS_SQL),
    ("campaign_exposures", plans.CAMPAIGN_EXPOSURES_SQL),
    ("repeated_exposure_events", plans.REPEATED_EXPOSURE_EVENTS_SQL),
    ("late_exposures", plans.LATE_EXPOSURES_SQL),
    ("orphan_exposures", plans.ORPHAN_EXPOSURES_SQL),
    ("register_campaigns", plans.REGISTER_CAMPAIGNS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, root, name, sql):
    assert_same_rows(getattr(plans, name)(spark, root), sql, root)


def test_odd_tables_match_sql(spark):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(plans.ctr_by_hour_publisher_device(spark, odd), plans.CTR_BY_HOUR_PUBLISHER_DEVICE_SQL, odd)
    assert_same_rows(plans.ad_name_attributes(spark, odd), plans.AD_NAME_ATTRIBUTES_SQL, odd)


def _exposures(spark, rows):
    return spark.createDataFrame(
        rows,
        "ad_name string, publisher string, os string, device string, event_date string, "
        "event_hour int, click int, monthly_campaign_id bigint",
    )


def test_threshold_is_strict_and_ctr_counts_click_rows(spark):
    rows = [("a", "p", "Mac", "Desktop", "2024-01-01 10:00:00", 10, 0, 1)] * 3
    rows += [("a", "p", "Mac", "Desktop", "2024-01-01 10:00:00", 10, 1, 1)]
    rows += [("b", "p", "Mac", "Desktop", "2024-01-01 10:00:00", 10, 0, 1)] * 5
    df = _exposures(spark, rows)
    out = {r.ad_name: r.ctr for r in ctr.aggregate_ctr(df, ["publisher"], 3).collect()}
    assert out == {"a": 0.25, "b": 0.0}
    out = {r.ad_name for r in ctr.aggregate_ctr(df, ["publisher"], 4).collect()}
    assert out == {"b"}


def test_unknown_dimension_is_rejected_before_any_job():
    with pytest.raises(ValueError):
        ctr.validate_dimensions(["publisher", "weekday"])


def test_empty_selector_list_selects_nothing(spark):
    campaigns = spark.createDataFrame(
        [(1, "automobile", "x", 1, 2024, "/r")],
        "id bigint, ontology string, name string, month int, year int, banner_root string",
    )
    assert selection.select_campaigns(campaigns, ontologies=["automobile"]).count() == 1
    assert selection.select_campaigns(campaigns, ontologies=["automobile"], names=[]).count() == 0
    # Years and months given as text are accepted.
    assert selection.select_campaigns(campaigns, years=["2024"], months=["1"]).count() == 1


def test_name_attribute_edge_cases(spark):
    # Made-up creative names that exercise each parsing rule.
    names = [
        ("X_ORVANTAX4_RED_970x90_2019-01-14", "970x90", "970", "90", "2019-01-14", "RED", "ORVANTA"),
        ("ORVANTA X4 RED 970X90 2019_1_14", "970x90", "970", "90", "2019-01-14", "RED", "ORVANTA X4"),
        ("LUMIO 2019-02-03 2018-7-21", "", "", "", "2018-07-21", "", "LUMIO"),
        ("FEATURED BLUE KESTRELLA", "", "", "", "", "RED", "KESTRELLA"),
        ("lumio red 2019-1-4", "", "", "", "", "", ""),
    ]
    df = spark.createDataFrame([(n[0],) for n in names], "ad_name string")
    got = {tuple(r) for r in ctr.name_attributes(df, "ad_name").collect()}
    assert got == set(names)


def test_design_attributes_plan_has_no_python(spark, root):
    plan = plans.ctr_by_design_attributes(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "BatchEvalPython" not in plan
    df = plans.ctr_by_hour_publisher(spark, root)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert df.filter(F.col("ctr") > 1).count() == 0
