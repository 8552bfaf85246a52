"""Schemas and column names of the calls, incident and refresh exports."""

from __future__ import annotations

from pyspark.sql import types as T

# Calls export (also the layout of the refresh re-export), in source order.
CALL_FIELDS: list[tuple[str, T.DataType]] = [
    ("call_number", T.LongType()),
    ("unit_id", T.StringType()),
    ("incident_number", T.LongType()),
    ("call_type", T.StringType()),
    ("call_date", T.StringType()),
    ("watch_date", T.StringType()),
    ("received_dttm", T.StringType()),
    ("entry_dttm", T.StringType()),
    ("dispatch_dttm", T.StringType()),
    ("response_dttm", T.StringType()),
    ("on_scene_dttm", T.StringType()),
    ("transport_dttm", T.StringType()),
    ("hospital_dttm", T.StringType()),
    ("call_final_disposition", T.StringType()),
    ("available_dttm", T.StringType()),
    ("address", T.StringType()),
    ("city", T.StringType()),
    ("zipcode_of_incident", T.IntegerType()),
    ("battalion", T.StringType()),
    ("station_area", T.StringType()),
    ("box", T.StringType()),
    ("original_priority", T.StringType()),
    ("priority", T.StringType()),
    ("final_priority", T.IntegerType()),
    ("als_unit", T.BooleanType()),
    ("call_type_group", T.StringType()),
    ("number_of_alarms", T.IntegerType()),
    ("unit_type", T.StringType()),
    ("unit_sequence", T.IntegerType()),
    ("fire_prevention_district", T.StringType()),
    ("supervisor_district", T.StringType()),
    ("neighborhood", T.StringType()),
    ("location", T.StringType()),
    ("row_id", T.StringType()),
    ("data_as_of", T.TimestampNTZType()),
    ("data_loaded_at", T.TimestampNTZType()),
]

CALLS_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CALL_FIELDS])
CALL_COLUMNS = [n for n, _ in CALL_FIELDS]

# Incident reports export, in source order.
INCIDENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("incident_number", T.LongType()),
    ("exposure_number", T.IntegerType()),
    ("address", T.StringType()),
    ("incident_date", T.StringType()),
    ("call_number", T.LongType()),
    ("alarm_dttm", T.StringType()),
    ("arrival_dttm", T.StringType()),
    ("close_dttm", T.StringType()),
    ("city", T.StringType()),
    ("battalion", T.StringType()),
    ("station_area", T.StringType()),
    ("suppression_units", T.IntegerType()),
    ("suppression_personnel", T.IntegerType()),
    ("ems_units", T.IntegerType()),
    ("ems_personnel", T.IntegerType()),
    ("other_units", T.IntegerType()),
    ("other_personnel", T.IntegerType()),
    ("first_unit_on_scene", T.StringType()),
    ("estimated_property_loss", T.LongType()),
    ("estimated_contents_loss", T.LongType()),
    ("fire_fatalities", T.IntegerType()),
    ("fire_injuries", T.IntegerType()),
    ("civilian_fatalities", T.IntegerType()),
    ("civilian_injuries", T.IntegerType()),
    ("number_of_alarms", T.IntegerType()),
    ("primary_situation", T.StringType()),
    ("mutual_aid", T.StringType()),
    ("action_taken_primary", T.StringType()),
    ("property_use", T.StringType()),
    ("supervisor_district", T.StringType()),
    ("neighborhood_district", T.StringType()),
    ("data_as_of", T.TimestampNTZType()),
]

INCIDENTS_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in INCIDENT_FIELDS])
INCIDENT_COLUMNS = [n for n, _ in INCIDENT_FIELDS]

# Date texts (MM/dd/yyyy) and date-time texts (MM/dd/yyyy hh:mm:ss a) of a call,
# each mapped to the name of its parsed timestamp column.
CALL_DATE_COLUMNS = {"call_date": "call_date_ts", "watch_date": "watch_date_ts"}
CALL_DATETIME_COLUMNS = {
    "received_dttm": "received_ts",
    "entry_dttm": "entry_ts",
    "dispatch_dttm": "dispatch_ts",
    "response_dttm": "response_ts",
    "on_scene_dttm": "on_scene_ts",
    "transport_dttm": "transport_ts",
    "hospital_dttm": "hospital_ts",
    "available_dttm": "available_ts",
}

INCIDENT_DATE_COLUMNS = {"incident_date": "incident_date_ts"}
INCIDENT_DATETIME_COLUMNS = {
    "alarm_dttm": "alarm_ts",
    "arrival_dttm": "arrival_ts",
    "close_dttm": "close_ts",
}

TABLE_CALLS = "service_calls"
TABLE_INCIDENTS = "fire_incidents"
TABLE_REFRESH = "call_refresh"
TABLE_POSTINGS = "unit_postings"
