"""Column names and types of the flow tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 26 columns of a parsed flow table, in table order.
FLOW_FIELDS = [
    ("flow_id", T.StringType()),
    ("source_ip", T.StringType()),
    ("source_port", T.LongType()),
    ("destination_ip", T.StringType()),
    ("destination_port", T.LongType()),
    ("protocol", T.LongType()),
    ("timestamp", T.StringType()),
    ("flow_duration", T.LongType()),
    ("total_fwd_packets", T.LongType()),
    ("total_backward_packets", T.LongType()),
    ("total_length_of_fwd_packets", T.LongType()),
    ("total_length_of_bwd_packets", T.LongType()),
    ("fwd_packet_length_max", T.LongType()),
    ("bwd_packet_length_max", T.LongType()),
    ("flow_bytes_s", T.DoubleType()),
    ("flow_packets_s", T.DoubleType()),
    ("flow_iat_mean", T.DoubleType()),
    ("fwd_header_length", T.LongType()),
    ("packet_length_mean", T.DoubleType()),
    ("syn_flag_count", T.LongType()),
    ("ack_flag_count", T.LongType()),
    ("init_win_bytes_forward", T.LongType()),
    ("init_win_bytes_backward", T.LongType()),
    ("active_mean", T.DoubleType()),
    ("idle_mean", T.DoubleType()),
    ("label", T.StringType()),
]
FLOW_COLUMNS = [name for name, _ in FLOW_FIELDS]
FLOW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FLOW_FIELDS])

LABEL = "label"
BENIGN = "BENIGN"

# Identifier columns: never model features.
IDENTIFIER_COLUMNS = ["flow_id", "source_ip", "source_port", "destination_ip",
                      "destination_port", "protocol", "timestamp"]

# The three derived features, appended after the raw measures.
DERIVED_FEATURES = ["fwd_bwd_ratio", "fwd_bytes_ratio", "pkt_rate"]

# Classes a released model must predict; Infiltration and Heartbleed are too
# rare to be required.
EXPECTED_CLASSES = ["BENIGN", "DDoS", "PortScan", "Bot", "FTP-Patator",
                    "SSH-Patator", "Web Attack"]


def double_columns(schema: T.StructType) -> list[str]:
    """Names of the floating-point columns of a schema."""
    return [f.name for f in schema.fields
            if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
