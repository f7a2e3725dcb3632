"""Matching, training set, folds, encodings, scenario grids, fitting and serving."""

from __future__ import annotations

import collections
import itertools
import json
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.operators import matching
from adlens.plans import models as plans
from adlens.plans import ctr as ctr_plans
from comparing import normalized_rows

COLORS = ("RED", "WHITE", "GRAY", "BLUE", "GREEN")
MODELS = ("ORVANTA", "KESTRA", "KESTRELLA", "LUMIO")


def py_attributes(name: str) -> tuple:
    """Date, color, model, height and width, parsed by the written rules."""

    def leftmost(words):
        hits = [(name.find(w), i, w) for i, w in enumerate(words) if name.find(w) >= 0]
        return min(hits)[2] if hits else ""

    size = re.search(r"([0-9]+)[xX]([0-9]+)", name)
    short = re.search(r"([0-9]{4}[-_])([0-9][-_][0-9]{2})", name)
    if short:
        date = (short.group(1) + "0" + short.group(2)).replace("_", "-")
    else:
        long = re.search(r"[0-9]{4}[-_][0-9]{2}[-_][0-9]{2}", name)
        date = long.group(0).replace("_", "-") if long else ""
    model = "ORVANTA X4" if "ORVANTA X4" in name else leftmost(MODELS)
    return (date, leftmost(COLORS), model, size.group(1) if size else "", size.group(2) if size else "")


def test_matching_matches_pairwise_scan(spark, root):
    inputs = plans.Inputs(spark, root)
    ads = [r.ad_name for r in inputs.exposures.select("ad_name").distinct().collect()]
    banners = [(r.monthly_campaign_id, r.banner_name) for r in inputs.banners.collect()]
    want = {}
    for ad in ads:
        hits = sorted(
            (b.encode(), c, b) for c, b in banners if py_attributes(b) == py_attributes(ad)
        )
        if hits:
            want[ad] = (hits[0][2], hits[0][1])
    got = {r.ad_name: (r.banner_name, r.monthly_campaign_id) for r in inputs.matches().collect()}
    assert got == want
    assert got, "expected some matches"
    unmatched = {r.ad_name for r in plans.unmatched_ads(spark, root).collect()}
    assert unmatched == set(ads) - set(want)


def test_match_plan_is_an_equi_join(spark, root):
    plan = plans.match_ads_to_banners(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_training_set_rows(spark, root):
    data = plans.ctr_training_set(spark, root)
    assert data.columns == [
        "banner_name", "feature0", "feature1", "feature2", "feature3", "feature4",
        "event_hour", "publisher", "device", "ctr",
    ]
    linked = {r.ad_name for r in plans.match_ads_to_banners(spark, root).collect()}
    ctr_rows = ctr_plans.ctr_by_hour_publisher_device(spark, root)
    assert data.count() == ctr_rows.filter(F.col("ad_name").isin(list(linked))).count()

    # The same rows composed on the driver from the separately tested parts.
    banner_of = {
        r.ad_name: (r.monthly_campaign_id, r.banner_name)
        for r in plans.match_ads_to_banners(spark, root).collect()
    }
    features = {
        (r.monthly_campaign_id, r.banner_name): tuple(r)[2:]
        for r in plans.Inputs(spark, root).banner_features().collect()
    }
    want = [
        (banner_of[r.ad_name][1], *features[banner_of[r.ad_name]],
         r.event_hour, r.publisher, r.device, r.ctr)
        for r in ctr_rows.collect()
        if r.ad_name in banner_of
    ]
    assert normalized_rows(tuple(r) for r in data.collect()) == normalized_rows(want)


def test_grouped_folds_on_data(spark, root):
    data = plans.ctr_training_set(spark, root)
    counts = collections.Counter(r.banner_name for r in data.collect())
    order = sorted(counts, key=lambda b: (-counts[b], b.encode()))
    want = {b: (counts[b], i % 2) for i, b in enumerate(order)}
    got = {r.banner_name: (r.rows, r.fold) for r in plans.grouped_folds(spark, root).collect()}
    assert got == want


def test_invalid_model_inputs_fail_early(spark):
    with pytest.raises(ValueError):
        plans.Inputs.training_set(None, ["hour"])
    with pytest.raises(ValueError):
        matching.link_ads(None, None, matching.MatchRule(lambda a: [], lambda b: []))
