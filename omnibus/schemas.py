"""Schemas of the JSON payloads and of the stored tables.

JSON numbers are read into string fields as their text, so ids keep their digits
and dirty values can be cleaned with column expressions afterwards.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

ARRIVE_ITEM = T.StructType([
    T.StructField("stop", S), T.StructField("line", S), T.StructField("bus", S),
    T.StructField("destination", S), T.StructField("estimateArrive", S),
])

STOPINFO_LINE = T.StructType([
    T.StructField("line", S), T.StructField("label", S), T.StructField("nameA", S),
    T.StructField("nameB", S), T.StructField("color", S),
])

STOPINFO = T.StructType([
    T.StructField("stopId", S), T.StructField("stopName", S),
    T.StructField("lines", T.ArrayType(STOPINFO_LINE)),
])

# Arrival envelope: code, description, datetime and data[] of Arrive[] and StopInfo[].
ARRIVAL_ENVELOPE = T.StructType([
    T.StructField("code", S), T.StructField("description", S), T.StructField("datetime", S),
    T.StructField("data", T.ArrayType(T.StructType([
        T.StructField("Arrive", T.ArrayType(ARRIVE_ITEM)),
        T.StructField("StopInfo", T.ArrayType(STOPINFO)),
    ]))),
])

# Operator's daily stop list of one line and path.
LINE_STOPS_ENVELOPE = T.StructType([
    T.StructField("code", S),
    T.StructField("data", T.ArrayType(T.StructType([
        T.StructField("line", S), T.StructField("label", S), T.StructField("nameA", S),
        T.StructField("nameB", S), T.StructField("path", S),
        T.StructField("stops", T.ArrayType(T.StructType([
            T.StructField("stop", S), T.StructField("name", S), T.StructField("postalAddress", S),
        ]))),
    ]))),
])

CALENDAR_ENVELOPE = T.StructType([
    T.StructField("code", S),
    T.StructField("data", T.ArrayType(T.StructType([
        T.StructField("date", S), T.StructField("dayType", S),
    ]))),
])

_TRANSLATED = T.StructType([
    T.StructField("translation", T.ArrayType(T.StructType([
        T.StructField("text", S), T.StructField("language", S),
    ]))),
])

# GTFS-realtime alert feed decoded to JSON (public field names).
ALERT_FEED = T.StructType([
    T.StructField("header", T.StructType([T.StructField("timestamp", T.LongType())])),
    T.StructField("entity", T.ArrayType(T.StructType([
        T.StructField("id", S),
        T.StructField("alert", T.StructType([
            T.StructField("active_period", T.ArrayType(T.StructType([
                T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
            ]))),
            T.StructField("informed_entity", T.ArrayType(T.StructType([
                T.StructField("route_id", S), T.StructField("stop_id", S),
            ]))),
            T.StructField("cause", S), T.StructField("effect", S),
            T.StructField("header_text", _TRANSLATED), T.StructField("description_text", _TRANSLATED),
            T.StructField("url", _TRANSLATED),
        ])),
    ]))),
])

POINT = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])
POLYLINE = T.ArrayType(POINT)


def ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


_SIMPLE = {"string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(),
           "boolean": T.BooleanType(), "date": T.DateType(), "timestamp": T.TimestampType()}


def _t(spec: str) -> T.StructType:
    """Struct type from ``name type, ...`` with simple types (no session needed)."""
    fields = []
    for part in spec.split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _SIMPLE[typ]))
    return T.StructType(fields)


# Stored tables of the v1 model.
BRONZE_V1 = _t("ingest_id string, ingested_at timestamp, endpoint string, request_stop_id int, "
               "request_key string, api_code string, api_description string, payload_json string")
SILVER_OBSERVATIONS = _t("_rk string, stop_id int, line_id string, line_label string, bus_id string, "
                         "destination string, eta_seconds int, datetime_polling timestamp, ingested_at timestamp, "
                         "payload_sha string, ingest_id string, item_pos int")
QUARANTINE = _t("ingest_id string, item_pos int, reason string, request_key string, ingested_at timestamp, "
                "line_label string")
STOPS_DIM = _t("stop_id int, stop_name string, stop_lat double, stop_lon double, direction_text string, "
               "in_scope boolean, catalog_loaded_at date")
LINES_DIM = _t("line_id string, line_label string, name_a string, name_b string, in_scope boolean, "
               "catalog_loaded_at date")
STOP_LINES = _t("stop_id int, line_id string, line_label string, is_terminus boolean, direction_id int, "
                "catalog_loaded_at date")
GOLD_V1 = _t("stop_id int, line_id string, line_label string, destination string, eta_seconds int, "
             "has_upcoming_bus boolean, origin_stop_notice boolean, is_stale boolean, updated_at timestamp")

# Stored tables of the v4 model.
BRONZE_V4 = _t("ingest_id string, ingested_at timestamp, source_system string, resource_kind string, "
               "resource_key string, http_status int, api_code string, api_description string, payload string, "
               "content_sha256 string, timezone_note string")
SILVER_ARRIVES = _t("_rk string, stop_id string, line_id string, line_label string, direction_id int, "
                    "bus_id string, destination string, eta_seconds int, datetime_polling timestamp, "
                    "ingested_at timestamp, stop_name string, stop_lat double, stop_lon double, "
                    "direction_text string, name_a string, name_b string, is_terminus boolean, "
                    "catalog_loaded_at date, day_type string, map_ok boolean")
SILVER_ALERTS = _t("_rk string, alert_id string, line_id string, alert_header string, alert_cause string, "
                   "alert_effect string, alert_url string, active_period_start timestamp, "
                   "active_period_end timestamp, snapshot_at timestamp, ingested_at timestamp, map_ok boolean")
GOLD_V4 = _t("stop_id string, line_id string, direction_id int, line_label string, stop_name string, "
             "direction_text string, name_a string, name_b string, destination string, eta_seconds_1 int, "
             "bus_id_1 string, eta_seconds_2 int, bus_id_2 string, has_upcoming_bus boolean, is_stale boolean, "
             "origin_stop_notice boolean, is_terminus boolean, catalog_loaded_at date, day_type string, "
             "updated_at timestamp, freq_observed_weekday_min double, freq_observed_weekend_min double, "
             "freq_sample_size_weekday int, freq_sample_size_weekend int, alert_active boolean, "
             "alert_header string, alert_cause string, alert_effect string, alert_url string")

# Where a stop is, and the buses of both slots.
MAP_COLUMNS = ["stop_lat", "stop_lon", "bus_lat_1", "bus_lon_1", "bus_lat_2", "bus_lon_2"]
LIVE_BOARD = T.StructType(GOLD_V4.fields + [T.StructField(c, T.DoubleType()) for c in MAP_COLUMNS])

ALERT_COLUMNS = ["alert_active", "alert_header", "alert_cause", "alert_effect", "alert_url"]
GOLD_V4_KEY = ["stop_id", "line_id", "direction_id"]

TABLES = {
    "v1": {
        "bronze_emt_raw": BRONZE_V1,
        "silver_arrival_observations": SILVER_OBSERVATIONS,
        "silver_quarantine": QUARANTINE,
        "silver_stops_dim": STOPS_DIM,
        "silver_lines_dim": LINES_DIM,
        "silver_stop_lines": STOP_LINES,
        "gold_stop_line_eta_latest": GOLD_V1,
    },
    "v4": {
        "bronze_emt_raw": BRONZE_V4,
        "silver_arrives": SILVER_ARRIVES,
        "silver_alerts": SILVER_ALERTS,
        "gold_emt_stop_line": GOLD_V4,
    },
}
