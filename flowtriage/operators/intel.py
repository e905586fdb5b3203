"""MITRE ATT&CK enrichment of detected classes.

The catalog has eight entries and never grows with the data, so lookups are
compiled into a ``CASE`` expression instead of a join: no shuffle, no
broadcast, and the same code runs on streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from flowtriage.schema import LABEL

# The technique catalog, in match-priority order:
# (class, technique id, technique name, tactic, our one-line description).
CATALOG = [
    ("DDoS", "T1498", "Network Denial of Service", "Impact",
     "Floods a service or link with traffic until it stops answering."),
    ("PortScan", "T1046", "Network Service Discovery", "Discovery",
     "Probes many ports to learn which services a host exposes."),
    ("Bot", "T1071", "Application Layer Protocol", "Command and Control",
     "Hides command traffic of compromised hosts in ordinary protocols."),
    ("FTP-Patator", "T1110", "Brute Force", "Credential Access",
     "Tries many passwords against the FTP login."),
    ("SSH-Patator", "T1110.001", "Password Guessing", "Credential Access",
     "Guesses passwords against the SSH login."),
    ("Web Attack", "T1190", "Exploit Public-Facing Application", "Initial Access",
     "Sends crafted requests to exploit a web application."),
    ("Infiltration", "T1078", "Valid Accounts", "Defense Evasion",
     "Acts from inside the network with legitimate credentials."),
    ("Heartbleed", "T1557", "Adversary-in-the-Middle", "Credential Access",
     "Reads memory of a TLS peer to steal keys and session data."),
]
ATTACK_BASE_URL = "https://attack.mitre.org/techniques/"

TECHNIQUE_FIELDS = ["technique_id", "technique_name", "tactic", "url"]


def technique_url(technique_id: str) -> str:
    """Catalog link; a sub-technique's dot becomes a path separator."""
    return ATTACK_BASE_URL + technique_id.replace(".", "/") + "/"


def _struct(entry) -> Column:
    cls, tid, name, tactic, desc = entry
    return F.struct(F.lit(tid).alias("technique_id"), F.lit(name).alias("technique_name"),
                    F.lit(tactic).alias("tactic"), F.lit(technique_url(tid)).alias("url"),
                    F.lit(desc).alias("description"))


def _null_struct() -> Column:
    return F.struct(*[F.lit(None).cast("string").alias(n)
                      for n in ("technique_id", "technique_name", "tactic", "url", "description")])


def technique_for(label: Column) -> Column:
    """Exact, case-sensitive catalog lookup; null when unmatched.

    A literal map keyed by class: one lookup per row.
    """
    lookup = F.create_map(*[x for entry in CATALOG for x in (F.lit(entry[0]), _struct(entry))])
    return lookup[label]


def technique_for_raw(label: Column) -> Column:
    """Exact match first; otherwise the first catalog class (in priority
    order) whose lower-case name is a substring of the lower-cased label."""
    lowered = F.lower(label)
    out = None
    for entry in CATALOG:
        cond = label == F.lit(entry[0])
        out = F.when(cond, _struct(entry)) if out is None else out.when(cond, _struct(entry))
    for entry in CATALOG:
        out = out.when(F.contains(lowered, F.lit(entry[0].lower())), _struct(entry))
    return out.otherwise(_null_struct())


def technique_name_for_id(technique_id: Column) -> Column:
    """Catalog name of a technique id, null when unlisted."""
    out = None
    for _, tid, name, _, _ in CATALOG:
        cond = technique_id == F.lit(tid)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def map_technique(df: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Attach technique id, name, tactic and link by exact class lookup."""
    t = technique_for(F.col(label_col))
    return df.withColumns({n: t[n] for n in TECHNIQUE_FIELDS})


def map_technique_fallback(df: DataFrame, label_col: str = LABEL) -> DataFrame:
    """Attach technique id and tactic to raw label text, with substring fallback.

    Never multiplies rows: the first matching class wins.
    """
    t = technique_for_raw(F.col(label_col))
    return df.withColumns({"technique_id": t["technique_id"], "tactic": t["tactic"]})


def technique_source_summary(flows: DataFrame, label_col: str = LABEL,
                             source_col: str = "source_ip") -> DataFrame:
    """Per mapped technique: its tactic, the flows carrying it and their distinct sources.

    Rows are first reduced to distinct (technique, source) pairs with their
    flow counts; that aggregation is combined map-side, so a source sending a
    third of all flows collapses to one row per task before the shuffle.
    """
    t = technique_for(F.col(label_col))
    mapped = (flows.select(t["technique_id"].alias("technique_id"), t["tactic"].alias("tactic"),
                           F.col(source_col).alias("src"))
              .where(F.col("technique_id").isNotNull()))
    pairs = mapped.groupBy("technique_id", "tactic", "src").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("technique_id", "tactic").agg(
        F.sum("n").cast("long").alias("flows"),
        F.count("src").alias("sources"))
