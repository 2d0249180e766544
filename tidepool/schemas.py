"""Schemas of the wire formats and stored tables.

Wire formats keep their original camelCase field names; parsed DataFrames use
snake_case.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

# A packet message on the topic. Every field is read as text so that numbers,
# numeric text and junk can be told apart after parsing; frameLen is converted
# by packet_parse.
PACKET_MESSAGE_FIELDS = [
    ("timestamp", "timestamp"),
    ("sourceIP", "source_ip"),
    ("destIP", "dest_ip"),
    ("sourceHostname", "source_hostname"),
    ("destHostname", "dest_hostname"),
    ("sourceMAC", "source_mac"),
    ("destMAC", "dest_mac"),
    ("protocols", "protocols"),
    ("sourcePort", "source_port"),
    ("destPort", "dest_port"),
    ("ipProto", "ip_proto"),
    ("frameLen", "frame_len"),
]

PACKET_MESSAGE_SCHEMA = T.StructType([T.StructField(wire, S) for wire, _ in PACKET_MESSAGE_FIELDS])

# The broker topic as stored or read: one row per message.
TOPIC_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("topic", S),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("value", S),
])

PACKET_COLUMNS = [
    "msg_offset", "arrival_ts", "packet_time", "source_ip", "dest_ip", "source_hostname", "dest_hostname",
    "source_mac", "dest_mac", "protocols", "source_port", "dest_port", "ip_proto", "frame_len",
]

# One raw capture line (tshark elastic JSON), with every leaf as text.
_LAYER_FIELDS = {
    "frame": ["frame_frame_len", "frame_frame_protocols"],
    "eth": ["eth_eth_src", "eth_eth_dst"],
    "ip": ["ip_ip_src", "ip_ip_dst", "ip_ip_src_host", "ip_ip_dst_host", "ip_ip_proto"],
    "tcp": ["tcp_tcp_srcport", "tcp_tcp_dstport"],
    "udp": ["udp_udp_srcport", "udp_udp_dstport"],
}
CAPTURE_LINE_SCHEMA = T.StructType([
    T.StructField("timestamp", S),
    T.StructField("index", S),
    T.StructField("layers", S),
])
CAPTURE_LAYERS_SCHEMA = T.StructType(
    [T.StructField(layer, T.MapType(S, S)) for layer in _LAYER_FIELDS]
)

SUBSCRIBERS_SCHEMA = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("ip", S),
    T.StructField("subscriber", S),
    T.StructField("machine_id", S),
    T.StructField("mac", S),
])

SUBSCRIBER_STATS_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("subscriber", S),
    T.StructField("second_party", S),
    T.StructField("bytes", T.LongType()),
    T.StructField("last_seen", T.TimestampType()),
])

GLOBAL_STATS_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("second_party", S),
    T.StructField("packets", T.LongType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("last_seen", T.TimestampType()),
])

ANOMALY_COLUMNS = [
    "timestamp", "detection_time", "subscriber", "second_party", "anomaly_type", "severity",
    "anomaly_score", "current_value", "baseline_value", "description",
]
TRAFFIC_ANOMALIES_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("detection_time", T.TimestampType()),
    T.StructField("subscriber", S),
    T.StructField("second_party", S),
    T.StructField("anomaly_type", S),
    T.StructField("severity", S),
    T.StructField("anomaly_score", T.DoubleType()),
    T.StructField("current_value", T.LongType()),
    T.StructField("baseline_value", T.DoubleType()),
    T.StructField("description", S),
])

STORED_TABLE_SCHEMAS = {
    "subscriber_stats": SUBSCRIBER_STATS_SCHEMA,
    "global_stats": GLOBAL_STATS_SCHEMA,
    "traffic_anomalies": TRAFFIC_ANOMALIES_SCHEMA,
}

AUDIO_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("id", S),
    T.StructField("filename", S),
    T.StructField("transcription", S),
    T.StructField("language", S),
    T.StructField("duration", T.DoubleType()),
    T.StructField("upload_timestamp", T.TimestampType()),
    T.StructField("metadata", T.MapType(S, S)),
    T.StructField("text_embedding", T.ArrayType(T.FloatType())),
    T.StructField("audio_embedding", T.ArrayType(T.FloatType())),
])

SEARCH_HIT_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("id", S),
    T.StructField("score", T.DoubleType()),
    T.StructField("filename", S),
    T.StructField("transcription", S),
    T.StructField("language", S),
    T.StructField("duration", T.DoubleType()),
    T.StructField("total", T.LongType()),
])
