"""Feed parsing, lookups, decoding and loading.

Jobs over lookup lines and listings are compared with their SQL in DuckDB.
Jobs over raw feed bytes are compared with a small brute-force decoder
written directly from the feed format, run on the collected lines.
"""

from __future__ import annotations

import collections
import os
import re

import pytest

from adlens.functions.devices import DEVICE_CLASSES
from adlens.operators import loading
from adlens.plans import ingest
from adlens.sources.tables import Tables
from comparing import assert_same_rows, normalized_rows

SQL_CASES = [
    ("match_file_choice", ingest.MATCH_FILE_CHOICE_SQL),
    ("build_match_lookups", ingest.BUILD_MATCH_LOOKUPS_SQL),
    ("repeated_lookup_keys", ingest.REPEATED_LOOKUP_KEYS_SQL),
    ("feed_size_check", ingest.FEED_SIZE_CHECK_SQL),
    ("feed_delivery_lag", ingest.FEED_DELIVERY_LAG_SQL),
    ("incomplete_feed_stamps", ingest.INCOMPLETE_FEED_STAMPS_SQL),
]


def odd_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("name,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_listing_jobs_match_sql(spark, which, name, sql):
    root = os.path.join(os.environ["TEST_DATA_DIR"], which)
    assert_same_rows(getattr(ingest, name)(spark, root), sql, root)


# ---------------------------------------------------------------------------
# Brute-force decoder written from the feed format.

PLAIN = re.compile(r"-?[0-9]+")


def split_feed(text):
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(text[j])
                j += 1
            if j < n:
                field = "".join(buf)
                k = text.find("\x7f", j + 1)
                fields.append(field)
                if k == -1:
                    return fields
                i = k + 1
                continue
        k = text.find("\x7f", i)
        if k == -1:
            fields.append(text[i:])
            return fields
        fields.append(text[i:k])
        i = k + 1


def as_int(fields, pos, bits=64):
    if pos >= len(fields) or not PLAIN.fullmatch(fields[pos]):
        return None
    value = int(fields[pos])
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


KIND_SPEC = {"AdsMatchfile": ("ad", "AdID", "AdName"), "SitesMatchfile": ("site", "SiteID", "SiteName"),
             "OSTypeMatchfile": ("os", "OSID", "OSName")}


def brute_lookups(match_rows):
    by_file = collections.defaultdict(list)
    for r in match_rows:
        by_file[r.file_name].append((r.line_no, r.line))
    kinds_of_stamp = collections.defaultdict(set)
    chosen = {}
    for name in by_file:
        spec = next((v for k, v in KIND_SPEC.items() if k in name), None)
        if spec is None:
            continue
        stamp = name.split("_")[-1]
        kinds_of_stamp[stamp].add(spec[0])
        key = (stamp, spec[0])
        if key not in chosen or name.encode() < chosen[key][0].encode():
            chosen[key] = (name, spec)
    lookup = {}
    for (stamp, kind), (name, spec) in chosen.items():
        lines = sorted(by_file[name])
        header = dict(lines).get(1)
        if header is None:
            continue
        cols = header.split("\x7f")
        kp = cols.index(spec[1]) if spec[1] in cols else None
        vp = cols.index(spec[2]) if spec[2] in cols else None
        for line_no, line in lines:
            if line_no == 1 or kp is None:
                continue
            f = line.split("\x7f")
            k = f[kp] if kp < len(f) else ""
            v = (f[vp] if vp < len(f) else "") if vp is not None else ""
            if not PLAIN.fullmatch(k):
                continue
            lookup[(stamp, kind, int(k))] = v if v != "" else None
    return lookup, kinds_of_stamp


def brute_classify(feed_rows, match_rows):
    lookup, kinds_of_stamp = brute_lookups(match_rows)
    out = {}
    for r in feed_rows:
        text = bytes(r.line).decode("latin-1")
        f = split_feed(text)
        stamp = r.source_file.split("_")[-1]
        code = as_int(f, 2, 32)
        date = f[3] if len(f) > 3 else None
        ad = lookup.get((stamp, "ad", as_int(f, 4)))
        pub = lookup.get((stamp, "site", as_int(f, 6)))
        os_name = lookup.get((stamp, "os", as_int(f, 20)))
        device = DEVICE_CLASSES.get(os_name) if os_name is not None else None
        two = date[11:13] if date is not None else ""
        hour = int(two) if re.fullmatch(r"[0-9]{2}", two) and int(two) <= 23 else None
        if kinds_of_stamp.get(stamp, set()) != {"ad", "site", "os"}:
            status = "incomplete_lookups"
        elif ad is None or ad == "Tracking Pixel":
            status = "filtered"
        elif code not in (1, 2):
            status = "bad_event_type"
        elif hour is None:
            status = "bad_event_hour"
        elif pub is None:
            status = "unknown_publisher"
        elif os_name is None:
            status = "unknown_os"
        elif device is None:
            status = "unknown_device"
        else:
            status = "valid"
        out[(r.source_file, r.line_no)] = dict(
            stamp=stamp, n=len(f), code=code, date=date, ad_id=as_int(f, 4), site_id=as_int(f, 6),
            os_id=as_int(f, 20), ad=ad, pub=pub, os=os_name, device=device, hour=hour,
            click=None if code is None else code - 1, status=status, line=bytes(r.line))
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def decoded(request, spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    t = Tables(spark, root)
    expected = brute_classify(t.feed_lines.collect(), t.match_lines.collect())
    return root, expected


def test_parse_feed_lines(spark, decoded):
    root, expected = decoded
    got = normalized_rows(tuple(r) for r in ingest.parse_feed_lines(spark, root).collect())
    want = normalized_rows(
        (k[0], k[1], v["stamp"], v["n"], v["code"], v["date"], v["ad_id"], v["site_id"], v["os_id"])
        for k, v in expected.items()
    )
    assert got == want


def test_decode_feed_events(spark, decoded):
    root, expected = decoded
    got = normalized_rows(tuple(r) for r in ingest.decode_feed_events(spark, root).collect())
    want = normalized_rows(
        (k[0], k[1], v["ad"], v["pub"], v["os"], v["device"], v["date"], v["hour"], v["click"])
        for k, v in expected.items() if v["status"] == "valid"
    )
    assert len(got) > 0
    assert got == want


def test_feed_rejects_and_partition_of_lines(spark, decoded):
    root, expected = decoded
    got = normalized_rows(tuple(r) for r in ingest.feed_rejects(spark, root).collect())
    want = normalized_rows(
        (k[0], k[1], v["status"], v["line"])
        for k, v in expected.items() if v["status"] not in ("valid", "filtered")
    )
    assert got == want
    statuses = collections.Counter(v["status"] for v in expected.values())
    summary = ingest.campaign_load_summary(spark, root).collect()
    assert sum(r.valid_lines + r.filtered_lines + r.rejected_lines for r in summary) <= len(expected)
    assert statuses["valid"] > 0


def test_shuffle_joins_decode_like_broadcast_joins(spark, decoded):
    """With broadcasting switched off the lookups are shuffle joins; rows must not change."""
    root, expected = decoded
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        events = normalized_rows(tuple(r) for r in ingest.decode_feed_events(spark, root).collect())
        rejects = normalized_rows(tuple(r) for r in ingest.feed_rejects(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert events == normalized_rows(
        (k[0], k[1], v["ad"], v["pub"], v["os"], v["device"], v["date"], v["hour"], v["click"])
        for k, v in expected.items() if v["status"] == "valid"
    )
    assert rejects == normalized_rows(
        (k[0], k[1], v["status"], v["line"])
        for k, v in expected.items() if v["status"] not in ("valid", "filtered")
    )


def test_unmapped_os_names(spark, decoded):
    root, expected = decoded
    counts = collections.defaultdict(lambda: [0, set()])
    for k, v in expected.items():
        if v["status"] == "unknown_device":
            counts[v["os"]][0] += 1
            counts[v["os"]][1].add(k[0])
    want = normalized_rows((os_name, c[0], len(c[1])) for os_name, c in counts.items())
    got = normalized_rows(tuple(r) for r in ingest.unmapped_os_names(spark, root).collect())
    assert got == want


def test_campaign_load_summary(spark, decoded):
    root, expected = decoded
    t = Tables(spark, root)
    owner = {}
    for r in t.feed_files.collect():
        if r.monthly_campaign_id is not None:
            owner[r.file_name] = min(owner.get(r.file_name, r.monthly_campaign_id), r.monthly_campaign_id)
    files = collections.Counter(owner.values())
    split = collections.defaultdict(lambda: [0, 0, 0])
    for (source, _), v in expected.items():
        if source not in owner:
            continue
        slot = 0 if v["status"] == "valid" else 1 if v["status"] == "filtered" else 2
        split[owner[source]][slot] += 1
    want = normalized_rows((cid, files[cid], *split[cid]) for cid in files)
    got = normalized_rows(tuple(r) for r in ingest.campaign_load_summary(spark, root).collect())
    assert got == want


def test_device_class_map_marks_unknown_spellings(spark):
    rows = {r.os: r.device for r in ingest.device_class_map(spark, odd_root()).collect()}
    assert rows
    for os_name, device in rows.items():
        assert device == DEVICE_CLASSES.get(os_name)


def test_lookup_name_drift(spark, decoded):
    root, _ = decoded
    t = Tables(spark, root)
    lookup, _ = brute_lookups(t.match_lines.collect())
    names = collections.defaultdict(set)
    stamps = collections.Counter()
    for (stamp, kind, key), value in lookup.items():
        if value is not None:
            names[(kind, key)].add(value)
            stamps[(kind, key)] += 1
    want = normalized_rows(
        (k[0], k[1], sorted(v, key=lambda s: s.encode()), stamps[k]) for k, v in names.items() if len(v) >= 2
    )
    got = normalized_rows(tuple(r) for r in ingest.lookup_name_drift(spark, root).collect())
    assert got == want
