"""Monitoring queries over the audit log.

The dashboard looks at the newest 200 records.  "Newest" is by the instant
the ISO-8601 timestamp denotes, ties to the higher id; taking them is a
``TakeOrderedAndProject`` (a per-partition top-k merged on one task), so only
200 rows per partition ever move.  Everything after that works on at most
200 rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from flowtriage.functions.alerts import is_threat, severity
from flowtriage.functions.text import format_decimal
from flowtriage.functions.timecols import audit_instant, utc_hour
from flowtriage.operators.ordering import number_rows

AUDIT_COLUMNS = ["id", "timestamp", "ip_hash", "prediction", "confidence", "technique_id",
                 "tactic", "top_features", "model_version"]
WINDOW_SIZE = 200
FEED_SIZE = 50
# Above this many rows a top-k is no longer merged on one task: the rows are
# numbered by a distributed sort instead.
SINGLE_TASK_TOP_K = 100_000

def _newest_first():
    return [F.col("__instant").desc_nulls_last(), F.col("id").desc()]


def with_instant(audit: DataFrame) -> DataFrame:
    return audit.withColumn("__instant", audit_instant(F.col("timestamp")))


def newest(audit: DataFrame, n: int = WINDOW_SIZE) -> DataFrame:
    """The ``n`` newest records (all when ``n`` is negative), with ``__instant``."""
    ordered = with_instant(audit).orderBy(*_newest_first())
    return ordered if n < 0 else ordered.limit(n)


def _rank_small(df: DataFrame) -> DataFrame:
    """Rank rows of an already bounded frame newest first."""
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*_newest_first())).cast("int"))


def recent_audit(audit: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` newest records, all columns, with their 1-based rank.

    A negative limit means every record.  Large limits (and no limit) are
    ranked with a distributed sort rather than merged in one task.
    """
    if 0 <= limit <= SINGLE_TASK_TOP_K:
        ranked = _rank_small(newest(audit, limit))
    else:
        ranked = number_rows(with_instant(audit), _newest_first(), "rank").withColumn(
            "rank", F.col("rank").cast("int"))
        if limit >= 0:
            ranked = ranked.where(F.col("rank") <= F.lit(limit))
    return ranked.select("rank", *AUDIT_COLUMNS)


def audit_view(audit: DataFrame, n: int = WINDOW_SIZE) -> DataFrame:
    """Columns of the dashboard's audit tab over the newest records."""
    return newest(audit, n).select("id", "timestamp", "ip_hash", "prediction", "confidence",
                                   "technique_id", "model_version")


def severity_grades(audit: DataFrame) -> DataFrame:
    """Severity of every record; narrow, so it also runs on streams."""
    return audit.select("id", "prediction", "confidence",
                        severity(F.col("prediction"), F.col("confidence")).alias("severity"))


def _kpi_columns(window: DataFrame):
    threat = is_threat(F.col("prediction"))
    total = F.count(F.lit(1))
    threats = F.count_if(threat)
    return [total.alias("total"), threats.alias("threats"),
            F.avg("confidence").alias("mean_confidence"),
            F.mode(F.when(threat, F.col("prediction")), True).alias("top_attack"),
            F.max(F.when(threat, F.struct(F.col("__instant"), F.col("id")))).alias("__latest")]


def _rate(threats, total):
    rate = F.try_divide(threats.cast("double"), total.cast("double")) * F.lit(100.0)
    return F.coalesce(F.round(rate, 1), F.lit(0.0))


def threat_kpis(audit: DataFrame, n: int = WINDOW_SIZE) -> DataFrame:
    """Total, threats, threat rate in percent (1 decimal) and mean confidence."""
    agg = newest(audit, n).agg(*_kpi_columns(audit))
    return agg.select("total", "threats", _rate(F.col("threats"), F.col("total")).alias("threat_rate"),
                      "mean_confidence")


def top_attack(audit: DataFrame, n: int = WINDOW_SIZE) -> DataFrame:
    """Most frequent non-benign class in the window (ties to the first name)."""
    window = newest(audit, n)
    counts = (window.where(is_threat(F.col("prediction")))
              .groupBy("prediction").agg(F.count(F.lit(1)).alias("c")))
    best = counts.agg(F.min(F.struct((-F.col("c")).alias("negc"), F.col("prediction").alias("p")))
                      .alias("b"))
    return best.select(F.col("b.p").alias("top_attack"),
                       F.coalesce(-F.col("b.negc"), F.lit(0)).cast("long").alias("detections"))


def threat_feed(audit: DataFrame, show_benign: bool = False, n: int = WINDOW_SIZE,
                feed_size: int = FEED_SIZE) -> DataFrame:
    """Newest threats first (benign too with ``show_benign``), at most 50.

    The window is taken before benign records are hidden, so they still use
    it up.
    """
    window = newest(audit, n)
    if not show_benign:
        window = window.where(is_threat(F.col("prediction")))
    feed = _rank_small(window.orderBy(*_newest_first()).limit(feed_size))
    return feed.select("rank", "id", "timestamp", "prediction", "confidence", "technique_id",
                       "tactic", severity(F.col("prediction"), F.col("confidence")).alias("severity"))


def confidence_percent(confidence) -> F.Column:
    """Confidence in percent, correctly rounded to 2 decimals."""
    return format_decimal(confidence * F.lit(100.0), 2).cast("double")


def latest_threat(audit: DataFrame, n: int = WINDOW_SIZE) -> DataFrame:
    """The newest threat in the window, or no row."""
    window = newest(audit, n).where(is_threat(F.col("prediction")))
    return window.orderBy(*_newest_first()).limit(1).select(
        "id", "timestamp", "prediction",
        confidence_percent(F.col("confidence")).alias("confidence_pct"),
        "technique_id", "tactic", "ip_hash")


def dashboard_snapshot(audit: DataFrame, n: int = WINDOW_SIZE) -> DataFrame:
    """Headline figures, top attack and latest threat id in one aggregation."""
    agg = newest(audit, n).agg(*_kpi_columns(audit))
    return agg.select("total", "threats", _rate(F.col("threats"), F.col("total")).alias("threat_rate"),
                      "mean_confidence", "top_attack",
                      F.col("__latest.id").alias("latest_threat_id"))


def audit_technique_summary(audit: DataFrame) -> DataFrame:
    """Per technique: detections, distinct sources, mean confidence, first and last seen.

    The first aggregation groups by (technique, source, tactic) with only
    numeric buffers, so it stays a hash aggregation combined map-side and a
    hot pseudonym (such as that of 0.0.0.0) shrinks before the shuffle; the
    smallest tactic text and the distinct sources are taken on that reduced
    table.
    """
    rows = with_instant(audit).where(F.col("technique_id").isNotNull())
    per_source = rows.groupBy("technique_id", "ip_hash", "tactic").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("confidence").alias("conf_sum"), F.count("confidence").alias("conf_n"),
        F.min("__instant").alias("first_seen"), F.max("__instant").alias("last_seen"))
    return per_source.groupBy("technique_id").agg(
        F.min("tactic").alias("tactic"),
        F.sum("n").cast("long").alias("detections"),
        F.count_distinct("ip_hash").alias("sources"),
        (F.sum("conf_sum") / F.sum("conf_n")).alias("mean_confidence"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"))


def source_threat_ranking(audit: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` pseudonymous sources by threats (then records, then hash)."""
    per_source = audit.groupBy("ip_hash").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(is_threat(F.col("prediction"))).alias("threats"))
    order = [F.col("threats").desc(), F.col("records").desc(), F.col("ip_hash").asc()]
    best = per_source.where(F.col("threats") > 0).orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "ip_hash", "records", "threats",
                         (F.col("threats") / F.col("records")).alias("threat_share"))


def model_version_summary(audit: DataFrame) -> DataFrame:
    """Records, threats, threat rate, mean confidence and time span per model version."""
    rows = with_instant(audit)
    threats = F.count_if(is_threat(F.col("prediction")))
    return rows.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("records"), threats.alias("threats"),
        F.avg("confidence").alias("mean_confidence"),
        F.min("__instant").alias("first_seen"), F.max("__instant").alias("last_seen"),
    ).select("model_version", "records", "threats",
             (F.col("threats").cast("double") / F.col("records").cast("double") * F.lit(100.0))
             .alias("threat_rate"),
             "mean_confidence", "first_seen", "last_seen")


# Four dot-separated groups of 1-3 digits that are not part of a longer run
# of digits and dots.
IPV4_PATTERN = r"(^|[^0-9.])[0-9]{1,3}(\.[0-9]{1,3}){3}([^0-9.]|$)"
HASH_PATTERN = r"^[0-9a-f]{16}\z"


def audit_privacy_check(audit: DataFrame) -> DataFrame:
    """One row per record and broken privacy rule; a clean log gives none.

    Every string column is searched for a raw IPv4 address.  Narrow (no
    shuffle), so it can run on every appended batch.
    """
    strings = [f.name for f in audit.schema.fields if f.dataType.typeName() == "string"]
    bad_hash = F.coalesce(~F.col("ip_hash").rlike(HASH_PATTERN), F.lit(True))
    raw_ip = F.lit(False)
    for c in strings:
        raw_ip = raw_ip | F.coalesce(F.col(c).rlike(IPV4_PATTERN), F.lit(False))
    problems = F.array_compact(F.array(F.when(bad_hash, F.lit("ip_hash_format")),
                                       F.when(raw_ip, F.lit("raw_ip"))))
    return audit.select("id", F.explode(problems).alias("problem"))


def distinct_sources_per_technique_approx(audit: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct sources per technique.

    Each group keeps a fixed-size sketch (about 12 KB at 1% relative standard
    deviation) whatever the number of sources, and sketches merge map-side.
    The 1% standard error keeps estimates well inside a 5% error bound.
    """
    return (audit.where(F.col("technique_id").isNotNull())
            .groupBy("technique_id")
            .agg(F.approx_count_distinct("ip_hash", rsd).cast("double").alias("approx_sources")))


def technique_trend(audit: DataFrame) -> DataFrame:
    """Detections per technique per hour: count, high-severity count, distinct
    sources and mean confidence.

    Pre-aggregated per (hour, technique, source) with map-side combining, so
    a busy hour or a hot source shrinks before the shuffle.
    """
    rows = (with_instant(audit).where(F.col("technique_id").isNotNull())
            .withColumn("hour", utc_hour(F.col("__instant"))))
    high = F.col("confidence") > F.lit(0.9)
    per_source = rows.groupBy("hour", "technique_id", "ip_hash").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(high).alias("high"),
        F.sum("confidence").alias("conf_sum"))
    return per_source.groupBy("hour", "technique_id").agg(
        F.sum("n").cast("long").alias("detections"),
        F.sum("high").cast("long").alias("high_severity"),
        F.count("ip_hash").alias("sources"),
        (F.sum("conf_sum") / F.sum("n")).alias("mean_confidence"))


def source_technique_profile(audit: DataFrame) -> DataFrame:
    """Per pseudonymous source and detected technique: detections, mean
    confidence and the first and last sighting, for analyst follow-up.
    Grouped with map-side combining, so a hot source costs one row per task
    before the shuffle."""
    rows = with_instant(audit).where(F.col("technique_id").isNotNull())
    return rows.groupBy("ip_hash", "technique_id").agg(
        F.count(F.lit(1)).alias("detections"), F.avg("confidence").alias("mean_confidence"),
        F.min("__instant").alias("first_seen"), F.max("__instant").alias("last_seen"))


def threat_incidents(audit: DataFrame, gap: str = "1 hour") -> DataFrame:
    """Detected threats of each source, parted wherever more than ``gap`` passes without one.

    Threats of one source, instant and class are combined before the windows, so
    a source that repeats itself costs one row per instant.
    """
    threats = (with_instant(audit).where(is_threat(F.col("prediction")))
               .groupBy("ip_hash", F.col("__instant").alias("at"), "prediction")
               .agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("id"), F.max("confidence").alias("confidence")))
    in_time = Window.partitionBy("ip_hash").orderBy("at", "id")
    starts = F.col("at") > F.lag("at").over(in_time) + F.expr(f"INTERVAL {gap}")
    numbered = (threats.withColumn("starts", F.coalesce(starts, F.lit(False)).cast("int"))
                .withColumn("incident", F.sum("starts").over(in_time)))
    per_class = numbered.groupBy("ip_hash", "incident", "prediction").agg(
        F.min(F.struct("at", "id")).alias("first"), F.max("at").alias("last"), F.sum("n").alias("n"),
        F.max("confidence").alias("confidence"))
    return per_class.groupBy("ip_hash", "incident").agg(
        F.min("first.at").alias("started_at"), F.max("last").alias("ended_at"), F.sum("n").alias("detections"),
        F.transform(F.sort_array(F.collect_list(F.struct("first", "prediction"))), lambda x: x["prediction"])
        .alias("attacks"), F.max("confidence").alias("max_confidence")).drop("incident")
