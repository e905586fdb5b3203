"""What a flow's source did in the hour before it.

Scans and floods show across many flows of one source rather than within one.
Counting distinct hosts in a sliding window would hold every flow of the window
for each row.  Here each host (or port) that a source talks to is *present*
from its first flow until an hour after its last one, so the number present is a
running sum of arrivals and departures.  The sum runs within one hour of a source
and starts from the total of its earlier hours, so that even a source with a large
share of all flows is spread over many tasks.  ``flows`` is worked out once and kept in the
shared work folder, as the counts and the rows they join both start from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from flowtriage.functions.timecols import flow_second
from flowtriage.session import run_folder

WINDOW_SECONDS = 3600
COUNTS = ["source_flows", "source_hosts", "source_ports"]


def _changes(spans: DataFrame, name: str, number=1) -> DataFrame:
    """Arrivals and departures of ``spans`` (``second`` to before ``until``) as changes of the count ``name``."""
    edges = F.array(F.struct(F.col("second"), F.lit(number).cast("long").alias(name)),
                    F.struct(F.col("until").alias("second"), (-F.lit(number)).cast("long").alias(name)))
    return spans.select("source_ip", F.explode(edges).alias("e")).select(
        "source_ip", "e.second", *[F.col(f"e.{c}") if c == name else F.lit(0).cast("long").alias(c) for c in COUNTS])


def _present(flows: DataFrame, value: str, name: str) -> DataFrame:
    """Changes in how many different values of a column each source has used within the window."""
    again = F.lead("second").over(Window.partitionBy("source_ip", value).orderBy("second"))
    spans = flows.select("source_ip", "second", value).distinct().withColumn(
        "until", F.least(F.col("second") + WINDOW_SECONDS + 1, again))
    return _changes(spans, name)


def source_context(flows: DataFrame) -> DataFrame:
    """``flows`` with ``source_flows``, ``source_hosts`` and ``source_ports``.

    They count the flows with the same ``source_ip`` from an hour before the row's time up to
    that time (both included), and their different destination addresses and ports.  Rows of one time count for
    each other.  A row without a readable time gets nulls and counts for no other row.
    """
    spark, path = flows.sparkSession, run_folder(flows.sparkSession, "source-context")
    flows.withColumn("__second", flow_second(F.col("timestamp"))).write.parquet(path)
    flows = spark.read.parquet(path)
    timed = flows.where(F.col("__second").isNotNull()).withColumn("second", F.col("__second"))
    total = (timed.groupBy("source_ip", "second").agg(F.count(F.lit(1)).alias("number"))
             .withColumn("until", F.col("second") + WINDOW_SECONDS + 1))
    changes = (_changes(total, "source_flows", F.col("number"))
               .union(_present(timed, "destination_ip", "source_hosts"))
               .union(_present(timed, "destination_port", "source_ports"))
               .groupBy("source_ip", "second").agg(*[F.sum(c).alias(c) for c in COUNTS])
               .withColumn("hour", F.floor(F.col("second") / 3600)))
    before = Window.partitionBy("source_ip").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (changes.groupBy("source_ip", "hour").agg(*[F.sum(c).alias(c) for c in COUNTS])
               .select("source_ip", "hour", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"earlier_{c}") for c in COUNTS]))
    within = Window.partitionBy("source_ip", "hour").orderBy("second")
    counts = (changes.select("source_ip", "hour", "second", *[F.sum(c).over(within).alias(c) for c in COUNTS])
              .join(earlier, ["source_ip", "hour"])
              .select("source_ip", F.col("second").alias("__second"),
                      *[(F.col(c) + F.col(f"earlier_{c}")).alias(c) for c in COUNTS]))
    return flows.join(counts, ["source_ip", "__second"], "left").drop("__second")
