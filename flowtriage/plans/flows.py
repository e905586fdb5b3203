"""Jobs over the captured flow table: cleaning, features and enrichment.

Each job reads ``flow_records`` from the data folder.  The ``*_SQL``
constants state the same results in plain SQL over the same tables; the
tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from flowtriage.functions.text import UNICODE_SPACE_CLASS
from flowtriage.operators import cleaning, context, features, intel
from flowtriage.schema import FLOW_FIELDS, FLOW_COLUMNS
from flowtriage.sources.tables import read_table


def flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flow_records")


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_flows(flows(spark, data_dir))


def dedup_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct flow rows over all columns."""
    return cleaning.dedup_flows(flows(spark, data_dir))


def drop_non_finite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flow rows without nulls, NaN or infinities; repeats kept."""
    return cleaning.drop_non_finite(flows(spark, data_dir))


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flow row with its label trimmed and consolidated."""
    return cleaning.normalize_labels(flows(spark, data_dir))


def clean_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean flow rows every downstream job starts from."""
    return clean_rows(spark, data_dir)


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What cleaning removed, in one row."""
    return cleaning.cleaning_report(flows(spark, data_dir))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean flows per class, ranked."""
    return cleaning.label_distribution(clean_rows(spark, data_dir))


def drop_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows without identifier columns."""
    return features.drop_identifiers(clean_rows(spark, data_dir))


def fwd_bwd_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward packet share per clean row."""
    df = clean_rows(spark, data_dir)
    return df.select("total_fwd_packets", "total_backward_packets",
                     features.fwd_bwd_ratio(df).alias("fwd_bwd_ratio"))


def fwd_bytes_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward byte share per clean row."""
    df = clean_rows(spark, data_dir)
    return df.select("total_length_of_fwd_packets", "total_length_of_bwd_packets",
                     features.fwd_bytes_ratio(df).alias("fwd_bytes_ratio"))


def pkt_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packets per microsecond per clean row."""
    df = clean_rows(spark, data_dir)
    return df.select("flow_duration", "total_fwd_packets", "total_backward_packets",
                     features.pkt_rate(df).alias("pkt_rate"))


def map_technique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Technique of each distinct clean class."""
    labels = clean_rows(spark, data_dir).select("label").distinct()
    return intel.map_technique(labels)


def map_technique_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Technique of each distinct raw (untrimmed) label, with substring fallback."""
    labels = flows(spark, data_dir).select("label").where(F.col("label").isNotNull()).distinct()
    return intel.map_technique_fallback(labels)


def technique_source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Techniques seen in the clean traffic, with flow and source counts."""
    return intel.technique_source_summary(clean_rows(spark, data_dir))


def source_context_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean flow with what its source did in the hour before: flows, hosts and ports."""
    kept = ["flow_id", "source_ip", "timestamp", "label"]
    rows = clean_rows(spark, data_dir).select(*kept, "destination_ip", "destination_port")
    return context.source_context(rows).select(*kept, *context.COUNTS)


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect), over tables registered by name.

_DOUBLES = [n for n, t in FLOW_FIELDS if t.typeName() == "double"]
_NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in FLOW_COLUMNS)
_FINITE = " AND ".join(f"isfinite({c})" for c in _DOUBLES)
_TRIM = f"regexp_replace(label, '^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$', '', 'g')"
_LABEL_SQL = (
    f"CASE WHEN {_TRIM} IN ({', '.join(repr(v) for v in cleaning.DOS_LABELS)}) THEN 'DDoS' "
    f"WHEN {_TRIM} IN ({', '.join(repr(v) for v in cleaning.WEB_ATTACK_LABELS)}) THEN 'Web Attack' "
    f"ELSE {_TRIM} END"
)
_OTHER = ", ".join(c for c in FLOW_COLUMNS if c != "label")

DEDUP_FLOWS_SQL = "SELECT DISTINCT * FROM flow_records"

DROP_NON_FINITE_SQL = f"SELECT * FROM flow_records WHERE {_NOT_NULL} AND {_FINITE}"

NORMALIZE_LABELS_SQL = f"SELECT {_OTHER}, {_LABEL_SQL} AS label FROM flow_records"

CLEAN_FLOWS_SQL = (
    f"SELECT {_OTHER}, {_LABEL_SQL} AS label FROM "
    f"(SELECT DISTINCT * FROM flow_records) d WHERE {_NOT_NULL} AND {_FINITE}"
)

CLEANING_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM flow_records)
SELECT (SELECT count(*) FROM flow_records) AS input_rows,
       (SELECT count(*) FROM flow_records) - (SELECT count(*) FROM d) AS duplicates_removed,
       (SELECT count(*) FROM d WHERE NOT ({_NOT_NULL} AND {_FINITE})) AS non_finite_removed,
       (SELECT count(*) FROM d WHERE {_NOT_NULL} AND {_FINITE}) AS clean_rows
"""

LABEL_DISTRIBUTION_SQL = f"""
SELECT label, count(*) AS flows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, label) AS INTEGER) AS rank
FROM ({CLEAN_FLOWS_SQL}) c GROUP BY label
"""

DROP_IDENTIFIERS_SQL = (
    "SELECT " + ", ".join(c for c in FLOW_COLUMNS if c not in
                          ("flow_id", "source_ip", "source_port", "destination_ip",
                           "destination_port", "protocol", "timestamp"))
    + f" FROM ({CLEAN_FLOWS_SQL}) c"
)

FWD_BWD_RATIO_SQL = (
    "SELECT total_fwd_packets, total_backward_packets, "
    "total_fwd_packets::DOUBLE / (total_fwd_packets + total_backward_packets + 1e-9) AS fwd_bwd_ratio "
    f"FROM ({CLEAN_FLOWS_SQL}) c"
)

FWD_BYTES_RATIO_SQL = (
    "SELECT total_length_of_fwd_packets, total_length_of_bwd_packets, "
    "total_length_of_fwd_packets::DOUBLE / (total_length_of_fwd_packets + total_length_of_bwd_packets + 1e-9) "
    f"AS fwd_bytes_ratio FROM ({CLEAN_FLOWS_SQL}) c"
)

PKT_RATE_SQL = (
    "SELECT flow_duration, total_fwd_packets, total_backward_packets, "
    "(total_fwd_packets + total_backward_packets)::DOUBLE / (flow_duration + 1e-9) AS pkt_rate "
    f"FROM ({CLEAN_FLOWS_SQL}) c"
)

TECHNIQUE_CATALOG_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"({i}, '{cls}', '{tid}', '{name}', '{tactic}', '{intel.technique_url(tid)}')"
    for i, (cls, tid, name, tactic, _) in enumerate(intel.CATALOG)
) + ") AS t(priority, class, technique_id, technique_name, tactic, url)"

MAP_TECHNIQUE_SQL = f"""
SELECT l.label, t.technique_id, t.technique_name, t.tactic, t.url
FROM (SELECT DISTINCT label FROM ({CLEAN_FLOWS_SQL}) c) l
LEFT JOIN ({TECHNIQUE_CATALOG_SQL}) t ON t.class = l.label
"""

MAP_TECHNIQUE_FALLBACK_SQL = f"""
WITH l AS (SELECT DISTINCT label FROM flow_records WHERE label IS NOT NULL),
cat AS ({TECHNIQUE_CATALOG_SQL}),
exact AS (SELECT l.label, c.technique_id, c.tactic FROM l JOIN cat c ON c.class = l.label),
loose AS (
  SELECT label, technique_id, tactic FROM (
    SELECT l.label, c.technique_id, c.tactic,
           row_number() OVER (PARTITION BY l.label ORDER BY c.priority) AS rn
    FROM l JOIN cat c ON contains(lower(l.label), lower(c.class))) x WHERE rn = 1)
SELECT l.label, coalesce(e.technique_id, f.technique_id) AS technique_id,
       CASE WHEN e.label IS NOT NULL THEN e.tactic ELSE f.tactic END AS tactic
FROM l LEFT JOIN exact e ON e.label = l.label LEFT JOIN loose f ON f.label = l.label
"""

TECHNIQUE_SOURCE_SUMMARY_SQL = f"""
SELECT t.technique_id, t.tactic, count(*) AS flows, count(DISTINCT c.source_ip) AS sources
FROM ({CLEAN_FLOWS_SQL}) c JOIN ({TECHNIQUE_CATALOG_SQL}) t ON t.class = c.label
GROUP BY t.technique_id, t.tactic
"""

SOURCE_CONTEXT_FEATURES_SQL = f"""
WITH c AS (SELECT *, row_number() OVER () AS row_no,
                  coalesce(try_strptime(timestamp, '%d/%m/%Y %H:%M'), try_strptime(timestamp, '%d/%m/%Y %H:%M:%S')) AS at
           FROM ({CLEAN_FLOWS_SQL}) f),
near AS (SELECT a.row_no, count(*) AS source_flows, count(DISTINCT b.destination_ip) AS source_hosts,
                count(DISTINCT b.destination_port) AS source_ports
         FROM c a JOIN c b ON b.source_ip = a.source_ip AND b.at BETWEEN a.at - INTERVAL 1 HOUR AND a.at
         GROUP BY a.row_no)
SELECT flow_id, source_ip, timestamp, label, source_flows, source_hosts, source_ports
FROM c LEFT JOIN near USING (row_no)
"""
