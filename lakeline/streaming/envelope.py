"""Parse a Kafka-shaped record envelope into the bronze shape.

Input columns are Spark's Kafka source columns (``key, value, topic, partition, offset,
timestamp, timestampType``); output keeps every envelope column except ``key`` and ``value`` and
adds the typed payload struct and four audit columns.  The projection is the same for a batch
DataFrame and a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeline.functions.payload import (
    decode_payload,
    enqueue_date,
    event_time,
    parse_json,
    payload_schema,
    processed_time,
    record_id,
)

ENVELOPE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")
AUDIT_COLUMNS = (
    "iot_event_timestamp",
    "eh_enqueued_timestamp",
    "eh_enqueued_date",
    "etl_processed_timestamp",
    "etl_rec_uuid",
)


def parse_envelope(
    df: DataFrame,
    schema: T.StructType | str,
    event_time_field: str | None = "timestamp",
    corrupt_field: str | None = None,
) -> DataFrame:
    """Envelope columns, ``parsed_records`` and the audit columns, one row per record.

    ``event_time_field`` names the payload's epoch-millisecond field; ``None`` (a payload
    without one) gives a NULL ``iot_event_timestamp``.  ``corrupt_field`` adds a field to the
    struct that keeps the raw text of records that did not parse cleanly.
    """
    struct = payload_schema(schema) if isinstance(schema, str) else schema
    if event_time_field is not None and event_time_field not in struct.fieldNames():
        raise ValueError(f"payload has no field {event_time_field!r}")
    kept = [c for c in df.columns if c not in ("key", "value")]
    parsed = df.select(
        *kept, parse_json(decode_payload("value"), struct, corrupt_field).alias("parsed_records")
    )
    if event_time_field is None:
        event = F.lit(None).cast("timestamp")
    else:
        event = event_time(F.col("parsed_records").getField(event_time_field))
    return parsed.select(
        *kept,
        "parsed_records",
        event.alias("iot_event_timestamp"),
        F.col("timestamp").alias("eh_enqueued_timestamp"),
        enqueue_date(F.col("timestamp")).alias("eh_enqueued_date"),
        processed_time().alias("etl_processed_timestamp"),
        record_id().alias("etl_rec_uuid"),
    )
