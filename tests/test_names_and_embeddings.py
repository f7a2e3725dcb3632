"""Suggested banner links and banner embeddings against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from adlens.functions import pixels
from adlens.operators import similar_names
from adlens.plans import images


def best_by_comparing_all(ads, banners, accepts=lambda a, b: True):
    def words(name):
        return set(re.findall("[A-Z0-9]+", re.sub("[a-z]", lambda m: m[0].upper(), name)))

    out = []
    for ad in ads:
        found = []
        for banner, campaign in banners:
            common = words(ad) & words(banner)
            if common and accepts(ad, banner):
                found.append((-len(common) / len(words(ad) | words(banner)), banner.encode(), campaign))
        out += [(ad, i, b.decode(), c, -s) for i, (s, b, c) in enumerate(sorted(found)[:3], 1)]
    return sorted(out)


def test_suggested_links_equal_comparing_all_pairs(spark):
    # Made-up names of few words, so that there are many ties and common words.
    rng = random.Random(5)
    words = ["red", "BLUE", "Quillon", "300x250", "v1", "v2", "é", "straße", "x4", "Kestra", "728X90", "lumio"]
    names = ["".join(rng.choice(words) + rng.choice("_- é.") for _ in range(rng.randrange(1, 7))) for _ in range(160)]
    ads = sorted({*names[:60], "", "unheard of"})
    banners = sorted({(name, rng.randrange(4)) for name in names[60:]})
    ads_df = spark.createDataFrame([(a,) for a in ads], "ad_name string")
    banners_df = spark.createDataFrame(banners, "banner_name string, monthly_campaign_id bigint").repartition(3)
    got = similar_names.suggest_links(ads_df, banners_df).collect()
    assert sorted(tuple(r) for r in got) == best_by_comparing_all(ads, banners)
    got = similar_names.suggest_links(ads_df, banners_df, accepts=lambda ad, banner: ad.substr(1, 1) == banner.substr(1, 1))
    want = best_by_comparing_all(ads, banners, lambda ad, banner: ad[:1] == banner[:1])
    assert sorted(tuple(r) for r in got.collect()) == want
    assert similar_names.suggest_links(ads_df, banners_df.limit(0)).count() == 0


@pytest.mark.parametrize("length", [1, 2, 5, 64, 65, 200, 700])
def test_resizing_smooths_and_interpolates_mirrored_samples(length):
    samples = np.random.default_rng(length).random(length)

    def at(i):
        """A sample of the signal that mirrors without repeating its ends."""
        i = abs(i) % max(1, 2 * (length - 1))
        return samples[i if i < length else 2 * (length - 1) - i]

    sigma = max(0, (length / 64 - 1) / 2)
    radius = int(4 * sigma + 0.5)
    weights = [np.exp(-0.5 * (k / sigma) ** 2) if sigma else 1.0 for k in range(-radius, radius + 1)]

    def smooth(i):
        return sum(w * at(i + k) for w, k in zip(weights, range(-radius, radius + 1), strict=True)) / sum(weights)

    want = []
    for i in range(64):
        place = (i + 0.5) * length / 64 - 0.5
        low = int(np.floor(place))
        want.append(smooth(low) * (1 - place + low) + smooth(low + 1) * (place - low))
    assert np.allclose(pixels.resize_weights(length, 64) @ samples, want, atol=1e-12)


def test_banner_embeddings_are_means_over_frames(spark, small_root):
    got = images.banner_embeddings(spark, small_root).collect()
    assert got
    banners = {(r.monthly_campaign_id, r.banner_name) for r in images.banner_features_mean(spark, small_root).collect()}
    assert {(r.monthly_campaign_id, r.banner_name) for r in got} == banners
    assert all(len(r.embedding) == 64 and 0 <= min(r.embedding) <= max(r.embedding) <= 1 for r in got)
    with pytest.raises(Exception, match="expected 64"):
        images.banner_embeddings(spark, small_root, encoder=lambda image: image[0, 0]).collect()
