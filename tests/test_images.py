"""Image inventory, visual features and pooling.

Features are checked on images whose answers are known by construction, and
on the real frames against a brute-force pure-Python computation written
from the feature definitions.
"""

from __future__ import annotations

import collections
import math
import os
import statistics
import urllib.parse

import numpy as np
import pandas as pd
import pytest

from adlens.functions import pixels
from adlens.operators import visual
from adlens.plans import images as plans
from adlens.sources.tables import Tables


def _image(rgb: np.ndarray) -> bytes:
    """RGB array to the stored B, G, R byte order."""
    return np.ascontiguousarray(rgb[:, :, ::-1]).astype(np.uint8).tobytes()


def known_images():
    white = np.full((16, 16, 3), 255)
    black = np.zeros((16, 16, 3))
    gray = np.full((16, 16, 3), 128)
    half = np.zeros((16, 16, 3))
    half[:, 8:] = 255
    yy, xx = np.mgrid[0:16, 0:16]
    checker = np.repeat((((yy + xx) % 2) * 255)[:, :, None], 3, axis=2)
    red = np.zeros((16, 16, 3))
    red[:, :, 0] = 255
    # name: (image, GLC, DNB, GLS, DNC, DNE, NCC, SLC)
    return {
        "white": (white, 0, 1, 0, 1, 1, 1, 256),
        "black": (black, 0, 1, 0, 1, 1, 0, 0),
        "gray": (gray, 0, 1, 0, 1, 1, 0, 256),
        "half": (half, 1, 2, 0.5, 2, 0.5, 1, 128),
        "checker": (checker, 1, 2, 0.5, 2, 0.5, 0, 1),
        "red": (red, 0, 1, 0, 1, 1, 0, 256),
    }


@pytest.mark.parametrize("name", list(known_images()))
def test_known_answers_numpy(name):
    rgb, *want = known_images()[name]
    image = pixels.Image(16, 16, 3, _image(rgb))
    got = [pixels.FEATURES[c](image) for c in ("GLC", "DNB", "GLS", "DNC", "DNE", "NCC", "SLC")]
    assert got == pytest.approx(want, abs=1e-9)


def test_known_answers_through_spark(spark):
    rows = [(name, 16, 16, 3, _image(v[0])) for name, v in known_images().items()]
    # Gray and BGRA versions of the half image, and an undecodable row.
    half = known_images()["half"][0]
    rows.append(("half_gray", 16, 16, 1, half[:, :, 0].astype(np.uint8).tobytes()))
    bgra = np.concatenate([half[:, :, ::-1], np.full((16, 16, 1), 7)], axis=2).astype(np.uint8)
    rows.append(("half_bgra", 16, 16, 4, bgra.tobytes()))
    rows.append(("broken", -1, -1, -1, b""))
    df = spark.createDataFrame(rows, "origin string, height int, width int, n_channels int, data binary")
    got = {r.origin: r.features for r in visual.extract_features(df, ["origin"]).collect()}
    assert "broken" not in got
    for name, (_, *want) in known_images().items():
        assert got[name] == pytest.approx(want[:5], abs=1e-9)
    assert got["half_gray"] == pytest.approx([1, 2, 0.5, 2, 0.5])
    assert got["half_bgra"] == pytest.approx([1, 2, 0.5, 2, 0.5])


def brute_planes(h, w, c, data):
    r, g, b = [], [], []
    for i in range(h * w):
        if c == 1:
            v = data[i]
            r.append(v), g.append(v), b.append(v)
        else:
            b.append(data[i * c]), g.append(data[i * c + 1]), r.append(data[i * c + 2])
    return r, g, b


def brute_five(h, w, c, data):
    r, g, b = brute_planes(h, w, c, data)
    gray = [(0.2125 * x + 0.7154 * y + 0.0721 * z) / 255 for x, y, z in zip(r, g, b)]
    s = sorted(gray)
    n = len(s)

    def pct(q):
        k = (n - 1) * q
        f = math.floor(k)
        return s[f] + (k - f) * (s[f + 1] - s[f]) if f + 1 < n else s[f]

    glc = pct(0.95) - pct(0.05)
    lo, hi = s[0], s[-1]
    if lo == hi:
        dnb = 1
    else:
        edges = [lo + i * (hi - lo) / 256 for i in range(257)]
        counts = [0] * 256
        for v in gray:
            i = 0
            while i < 255 and v >= edges[i + 1]:
                i += 1
            counts[i] += 1
        dnb = sum(1 for x in counts if x >= 0.01 * max(counts))
    gls = statistics.pstdev(gray)
    cells = collections.Counter((x // 32, y // 32, z // 32) for x, y, z in zip(r, g, b))
    top = max(cells.values())
    dnc = sum(1 for v in cells.values() if v >= 0.01 * top)
    dne = top / n
    return [glc, dnb, gls, dnc, dne]


def brute_slc(h, w, c, data):
    r, g, b = brute_planes(h, w, c, data)
    g8 = [(1868 * x + 9617 * y + 4899 * z + 8192) // 16384 for x, y, z in zip(r, g, b)]
    seen, best = set(), 0
    for start in range(h * w):
        if g8[start] == 0 or start in seen:
            continue
        stack, size = [start], 0
        seen.add(start)
        while stack:
            p = stack.pop()
            size += 1
            y, x = divmod(p, w)
            for ny, nx in ((y - 1, x), (y + 1, x), (y, x - 1), (y, x + 1)):
                q = ny * w + nx
                if 0 <= ny < h and 0 <= nx < w and g8[q] != 0 and q not in seen:
                    seen.add(q)
                    stack.append(q)
        best = max(best, size)
    return best


@pytest.fixture(scope="module")
def frames(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = Tables(spark, root).banner_frames.collect()
    return root, rows


def test_five_features_match_brute_force(spark, frames):
    root, rows = frames
    got = {r.origin: r.features for r in plans.frame_features_five(spark, root).collect()}
    expected = {
        r.origin: brute_five(r.height, r.width, r.n_channels, bytes(r.data))
        for r in rows if pixels.decodable(r.height, r.width, r.n_channels, r.data)
    }
    assert set(got) == set(expected)
    for origin, want in expected.items():
        assert got[origin] == pytest.approx(want, rel=1e-9, abs=1e-12), origin


def test_slc_matches_flood_fill(spark, frames):
    root, rows = frames
    got = {r.origin: r.slc for r in plans.frame_slc(spark, root).collect()}
    for r in rows:
        if pixels.decodable(r.height, r.width, r.n_channels, r.data):
            assert got[r.origin] == brute_slc(r.height, r.width, r.n_channels, bytes(r.data))


def test_components_on_random_masks():
    rng = np.random.default_rng(3)
    for _ in range(20):
        mask = rng.random((13, 17)) < 0.5
        sizes = sorted(pixels.component_sizes(mask).tolist())
        data = np.repeat((mask * 255).astype(np.uint8)[:, :, None], 3, axis=2).tobytes()
        assert (max(sizes) if sizes else 0) == brute_slc(13, 17, 3, data)
        assert sum(sizes) == int(mask.sum())


def flood_fill_sizes(mask):
    """Sizes of the face-connected components of a 2-D or 3-D mask, by breadth-first search."""
    seen = np.zeros(mask.shape, dtype=bool)
    steps = [tuple(d if i == axis else 0 for i in range(mask.ndim))
             for axis in range(mask.ndim) for d in (-1, 1)]
    sizes = []
    for start in zip(*np.nonzero(mask)):
        if seen[start]:
            continue
        seen[start] = True
        queue, size = [start], 0
        while queue:
            cell = queue.pop()
            size += 1
            for step in steps:
                nxt = tuple(c + d for c, d in zip(cell, step))
                if all(0 <= c < n for c, n in zip(nxt, mask.shape)) and mask[nxt] and not seen[nxt]:
                    seen[nxt] = True
                    queue.append(nxt)
        sizes.append(size)
    return sorted(sizes)


@pytest.mark.parametrize(
    "shape", [(13, 17), (1, 9), (9, 1), (3, 11, 7), (1, 6, 6), (4, 1, 5), (2, 2, 1)]
)
def test_component_sizes_match_flood_fill(shape):
    rng = np.random.default_rng(len(shape) * 100 + shape[0])
    masks = [np.zeros(shape, dtype=bool), np.ones(shape, dtype=bool)]
    masks += [rng.random(shape) < p for p in (0.2, 0.5, 0.7) for _ in range(5)]
    for mask in masks:
        assert sorted(pixels.component_sizes(mask).tolist()) == flood_fill_sizes(mask)


def test_approx_glc_within_bounds(spark, frames):
    root, _ = frames
    exact = {r.origin: r.glc for r in plans.frame_glc(spark, root).collect()}
    approx = {r.origin: r.approx_glc for r in plans.approx_frame_glc(spark, root).collect()}
    assert set(exact) == set(approx)
    for k in exact:
        assert approx[k] == pytest.approx(exact[k], abs=1e-12)


def brute_inventory(frame_rows, campaign_rows):
    out = []
    for c in campaign_rows:
        root = c.banner_root if c.banner_root.endswith("/") else c.banner_root + "/"
        for f in frame_rows:
            body = f.origin[5:] if f.origin.startswith("file:") else f.origin
            path = urllib.parse.unquote(body, encoding="utf-8")
            if not path.startswith(root):
                continue
            rest = path[len(root):]
            banner = rest.split("/")[0] if "/" in rest else None
            if banner is None:
                status = "loose"
            elif not path.endswith(".jpg"):
                status = "other"
            elif not pixels.decodable(f.height, f.width, f.n_channels, f.data):
                status = "undecodable"
            else:
                status = "frame"
            out.append((c.id, f.origin, path, banner, status))
    return sorted(out, key=repr)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_inventory_matches_brute_force(spark, which):
    root = os.path.join(os.environ["TEST_DATA_DIR"], which)
    t = Tables(spark, root)
    want = brute_inventory(t.banner_frames.collect(), t.campaigns.collect())
    got = sorted((tuple(r) for r in plans.frame_inventory(spark, root).collect()), key=repr)
    assert got == want


def test_pooling_matches_python(spark, frames):
    root, _ = frames
    t = Tables(spark, root)
    inv = [r for r in plans.frame_inventory(spark, root).collect() if r.status == "frame"]
    feats = {r.origin: r.features for r in plans.frame_features_five(spark, root).collect()}
    groups = collections.defaultdict(list)
    for r in inv:
        groups[(r.monthly_campaign_id, r.banner_name)].append(feats[r.origin])
    methods = {
        "mean": lambda v: sum(v) / len(v),
        "median": statistics.median,
        "max": max,
        "min": min,
    }
    for method, fn in methods.items():
        got = {
            (r.monthly_campaign_id, r.banner_name): [r[f"feature{i}"] for i in range(5)]
            for r in plans.banner_features(spark, root, method).collect()
        }
        assert set(got) == set(groups)
        for key, vectors in groups.items():
            want = [fn([v[i] for v in vectors]) for i in range(5)]
            assert got[key] == pytest.approx(want, rel=1e-9, abs=1e-12)
    assert t.campaigns.count() > 0


def test_unknown_codes_and_pooling_are_rejected():
    with pytest.raises(ValueError):
        visual.feature_extractor(["GLC", "XYZ"])
    with pytest.raises(ValueError):
        visual.feature_extractor(["NCH"])
    from adlens.operators import pooling

    with pytest.raises(ValueError):
        pooling.validate_pooling("mode")


def test_encoder_inputs_leave_a_task_in_small_steps():
    images = pd.DataFrame({"origin": range(200), "height": 2, "width": 2, "n_channels": 1, "data": bytes(range(4))})
    steps = list(visual._input_steps(images, ["origin"], 64))
    assert [n for step in steps for n in step["origin"]] == list(range(200))
    assert max(map(len, steps)) <= 64
    # Four bytes for each value; Python numbers would take eight times as many.
    assert all(row.nbytes == 4 * 64 * 64 * 3 for step in steps for row in step["pixels"])
