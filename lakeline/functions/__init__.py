"""Column expressions for topic payloads and audit columns."""

from lakeline.functions.payload import (
    DEVICE_PAYLOAD_DDL,
    WEATHER_PAYLOAD_DDL,
    decode_payload,
    enqueue_date,
    event_time,
    flat_struct_columns,
    parse_json,
    payload_schema,
    processed_time,
    record_id,
)

__all__ = [
    "DEVICE_PAYLOAD_DDL",
    "WEATHER_PAYLOAD_DDL",
    "decode_payload",
    "enqueue_date",
    "event_time",
    "flat_struct_columns",
    "parse_json",
    "payload_schema",
    "processed_time",
    "record_id",
]
