"""Feed and lookup jobs over a folder of tables.

The raw inputs are ``feed_files`` (the delivery listing), ``feed_lines`` (the
bytes of each feed line) and ``match_lines`` (the lines of the lookup files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import audits, decode, loading
from adlens.plans.images import import_frames
from adlens.session import ensure_checkpoint_dir, new_run_folder
from adlens.sources import lookups as lk
from adlens.sources.catalog import Warehouse
from adlens.sources.feeds import parse_feed_lines as parse_lines
from adlens.sources.feeds import spread_lines
from adlens.sources.tables import Tables


def parse_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    return parse_lines(spread_lines(Tables(spark, root).feed_lines))


def build_match_lookups(spark, root):
    return lk.build_lookups(Tables(spark, root).match_lines)


def match_file_choice(spark, root):
    return lk.file_choice(Tables(spark, root).match_lines)


def repeated_lookup_keys(spark, root):
    return lk.repeated_keys(Tables(spark, root).match_lines)


def lookup_name_drift(spark, root):
    return lk.name_drift(lk.build_lookups(Tables(spark, root).match_lines))


def device_class_map(spark, root):
    return lk.device_class_map(lk.build_lookups(Tables(spark, root).match_lines))


def _warehouse(spark: SparkSession, path: str | None) -> Warehouse:
    """The warehouse at ``path``, or a fresh one under the work root."""
    return Warehouse(spark, path or new_run_folder(spark, "warehouse"))


def incomplete_feed_stamps(spark, root, warehouse: str | None = None):
    """Feed files that can't be decoded, which are also written to the load report."""
    t = Tables(spark, root)
    loading.report_files(_warehouse(spark, warehouse), t.feed_files, t.match_lines)
    return decode.incomplete_feed_files(t.feed_files, t.match_lines)


def classified_lines(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return decode.classify_lines(spread_lines(t.feed_lines), t.match_lines)


def decode_feed_events(spark, root):
    return decode.decoded_events(classified_lines(spark, root))


def feed_rejects(spark, root, warehouse: str | None = None):
    """Write the rejected lines to the warehouse's quarantine, each once, and return it."""
    target = _warehouse(spark, warehouse)
    loading.quarantine(target, decode.rejected_lines(classified_lines(spark, root)))
    return target.table("quarantine")


def unmapped_os_names(spark, root):
    return decode.unmapped_os_names(classified_lines(spark, root))


def feed_size_check(spark, root):
    t = Tables(spark, root)
    return decode.feed_size_check(t.feed_files, t.feed_lines)


def feed_delivery_lag(spark, root):
    return decode.feed_delivery_lag(Tables(spark, root).feed_files)


def campaign_load_summary(spark, root):
    t = Tables(spark, root)
    return decode.campaign_load_summary(t.feed_files, classified_lines(spark, root))


def load_campaign_exposures(spark: SparkSession, root: str, warehouse: str | None = None):
    """Load the folder's delivered feeds into a warehouse and return the rows added.

    The folder's own ``exposures`` table counts as already loaded.  Without an
    explicit ``warehouse`` each call loads into a fresh one under the work root.
    """
    t = Tables(spark, root)
    return loading.load_feeds(
        _warehouse(spark, warehouse), t.feed_files, spread_lines(t.feed_lines), t.match_lines, t.exposures
    )


def load_campaigns(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Load every campaign into a warehouse and count what was loaded for each.

    A campaign registered under several ids is loaded under the first of them.  First its
    banners' frames are imported, then its feeds; its row in the catalog comes last, so a
    campaign that isn't in the catalog isn't loaded completely.  Every step can be
    repeated: a rerun after a failure adds what is missing, and a second run nothing.
    """
    t = Tables(spark, root)
    target = _warehouse(spark, warehouse)
    ensure_checkpoint_dir(spark)
    catalog = audits.campaign_catalog(t.campaigns)
    key = list(audits.NATURAL_KEY)
    first_ids = t.campaigns.select(*key, F.col("id").alias("monthly_campaign_id")).join(catalog.select(*key, "id"), key)
    owners = (
        decode.file_campaigns(t.feed_files)
        .join(first_ids.select("monthly_campaign_id", "id"), "monthly_campaign_id", "left")
        .select("file_name", F.col("id").alias("monthly_campaign_id"))
    )
    first_only = t.campaigns.join(catalog.select("id"), "id", "left_semi")
    frames = import_frames(target, t.banner_frames, first_only)

    stored = t.exposures.select("source_file").union(target.table("exposures").select("source_file"))
    # Held fast before the load changes what is stored.
    files = loading.files_to_load(owners, stored).checkpoint()
    loaded = loading.load_feeds(target, owners, spread_lines(t.feed_lines), t.match_lines, t.exposures)
    rejected = target.table("quarantine").join(files.withColumnRenamed("file_name", "source_file"), "source_file")
    target.register_campaigns(catalog)

    counted = catalog.select("id", *key)
    for name, rows in (("frames", frames), ("files", files), ("exposures", loaded), ("rejected_lines", rejected)):
        counts = rows.groupBy(F.col("monthly_campaign_id").alias("id")).agg(F.count(F.lit(1)).alias(name))
        counted = counted.join(counts, "id", "left")
    return counted.na.fill(0, ["frames", "files", "exposures", "rejected_lines"])


# ---------------------------------------------------------------------------
# The same results in SQL, over views named after the tables.

_CANDIDATES_SQL = """
SELECT DISTINCT file_name,
       split_part(file_name, '_', -1) AS stamp,
       CASE WHEN contains(file_name, 'AdsMatchfile') THEN 'ad'
            WHEN contains(file_name, 'SitesMatchfile') THEN 'site'
            WHEN contains(file_name, 'OSTypeMatchfile') THEN 'os' END AS kind
FROM match_lines
"""

MATCH_FILE_CHOICE_SQL = f"""
SELECT stamp, kind, min(file_name COLLATE "binary") AS file_name, count(DISTINCT file_name) AS candidates
FROM ({_CANDIDATES_SQL}) c WHERE kind IS NOT NULL GROUP BY stamp, kind
"""

_ENTRIES_SQL = f"""
WITH c AS (SELECT * FROM ({_CANDIDATES_SQL}) x WHERE kind IS NOT NULL),
h AS (
  SELECT m.file_name,
         list_position(string_split(m.line, chr(127)),
           CASE c.kind WHEN 'ad' THEN 'AdID' WHEN 'site' THEN 'SiteID' ELSE 'OSID' END) AS kp,
         list_position(string_split(m.line, chr(127)),
           CASE c.kind WHEN 'ad' THEN 'AdName' WHEN 'site' THEN 'SiteName' ELSE 'OSName' END) AS vp
  FROM match_lines m JOIN c USING (file_name) WHERE m.line_no = 1),
d AS (
  SELECT m.file_name, c.stamp, c.kind, m.line_no,
         CASE WHEN h.kp IS NULL OR h.kp = 0 THEN NULL
              ELSE coalesce(string_split(m.line, chr(127))[h.kp], '') END AS k,
         CASE WHEN h.vp IS NULL OR h.vp = 0 THEN NULL
              ELSE coalesce(string_split(m.line, chr(127))[h.vp], '') END AS v
  FROM match_lines m JOIN c USING (file_name) JOIN h USING (file_name) WHERE m.line_no > 1)
SELECT file_name, stamp, kind, line_no, TRY_CAST(k AS BIGINT) AS key_id, nullif(v, '') AS value
FROM d WHERE regexp_full_match(k, '-?[0-9]+') AND TRY_CAST(k AS BIGINT) IS NOT NULL
"""

BUILD_MATCH_LOOKUPS_SQL = f"""
WITH e AS ({_ENTRIES_SQL}),
chosen AS (SELECT min(file_name COLLATE "binary") AS file_name
           FROM ({_CANDIDATES_SQL}) c WHERE kind IS NOT NULL GROUP BY stamp, kind)
SELECT stamp, kind, key_id, arg_max(value, line_no) AS value, file_name
FROM e WHERE file_name IN (SELECT file_name FROM chosen)
GROUP BY stamp, kind, key_id, file_name
"""

REPEATED_LOOKUP_KEYS_SQL = f"""
WITH e AS ({_ENTRIES_SQL})
SELECT file_name, key_id, count(*) AS occurrences, arg_max(value, line_no) AS current_value
FROM e GROUP BY file_name, key_id HAVING count(*) >= 2
"""

FEED_SIZE_CHECK_SQL = """
WITH latest AS (
  SELECT file_name, arg_max(byte_size, (delivered_at, byte_size)) AS byte_size
  FROM feed_files GROUP BY file_name),
sizes AS (
  SELECT source_file AS file_name, count(*) AS lines,
         CAST(sum(octet_length(line) + 1) AS BIGINT) AS line_bytes
  FROM feed_lines GROUP BY source_file)
SELECT l.file_name, l.byte_size, coalesce(s.lines, 0) AS lines,
       coalesce(s.line_bytes, 0) AS line_bytes,
       CASE WHEN l.byte_size = 0 AND coalesce(s.lines, 0) = 0 THEN 'empty'
            WHEN l.byte_size = coalesce(s.line_bytes, 0) THEN 'ok' ELSE 'mismatch' END AS status
FROM latest l LEFT JOIN sizes s USING (file_name)
"""

FEED_DELIVERY_LAG_SQL = """
SELECT file_name,
       strptime(substring(split_part(file_name, '_', -1), 1, 10), '%Y%m%d%H') AS stamp_time,
       min(delivered_at) AS first_delivered_at,
       CAST(floor(epoch_us(min(delivered_at)
             - strptime(substring(split_part(file_name, '_', -1), 1, 10), '%Y%m%d%H')) / 60000000.0)
            AS BIGINT) AS lag_minutes,
       count(*) AS deliveries
FROM feed_files GROUP BY file_name
"""

INCOMPLETE_FEED_STAMPS_SQL = f"""
WITH kinds AS (
  SELECT stamp, list(DISTINCT kind) AS kinds FROM ({_CANDIDATES_SQL}) c
  WHERE kind IS NOT NULL GROUP BY stamp),
files AS (SELECT DISTINCT file_name, split_part(file_name, '_', -1) AS stamp FROM feed_files)
SELECT file_name, stamp,
       list_filter(['ad', 'os', 'site'], lambda k: NOT list_contains(coalesce(kinds, []), k)) AS missing
FROM files LEFT JOIN kinds USING (stamp)
WHERE len(list_filter(['ad', 'os', 'site'], lambda k: NOT list_contains(coalesce(kinds, []), k))) > 0
"""
