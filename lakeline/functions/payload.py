"""Payload and audit-column expressions.

All of these are built-in Spark expressions, so they run inside whole-stage code generation and
behave the same in a batch read and in a stream.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The device telemetry payload: 15 fields; ``timestamp`` is the event time in epoch milliseconds.
DEVICE_PAYLOAD_DDL = (
    "battery_level BIGINT, c02_level BIGINT, cca2 STRING, cca3 STRING, cn STRING, "
    "device_id BIGINT, device_name STRING, humidity BIGINT, ip STRING, latitude DOUBLE, "
    "lcd STRING, longitude DOUBLE, scale STRING, temp BIGINT, timestamp BIGINT"
)

# The weather payload: 20 fields, six of them with a space in the name, and no event time.
WEATHER_PAYLOAD_DDL = (
    "Country STRING, City STRING, Date STRING, Temperature BIGINT, Humidity BIGINT, "
    "`Wind Speed` BIGINT, `Wind Direction` STRING, Precipitation BIGINT, `Cloud Cover` BIGINT, "
    "Visibility BIGINT, Pressure BIGINT, `Dew Point` BIGINT, `UV Index` BIGINT, "
    "Sunrise STRING, Sunset STRING, Moonrise STRING, Moonset STRING, `Moon Phase` STRING, "
    "Conditions STRING, Icon STRING"
)

MICROS_PER_DAY = 86_400_000_000
# The first and last millisecond of the years 1 to 9999, which TIMESTAMP covers.
FIRST_MILLI, LAST_MILLI = -62_135_596_800_000, 253_402_300_799_999

# Blank text, or an opening brace and no closing one but at the very end.
BLANK_OR_FLAT = r"^[\x00-\x20]*+(\{[^}]*+(\}[\x00-\x20]*+)?)?\z"


def payload_schema(ddl: str) -> T.StructType:
    """A payload DDL string as a struct type (public parser; names may be back-quoted)."""
    return T.StructType.fromDDL(ddl)


def decode_payload(value: Column | str = "value") -> Column:
    """Binary payload as UTF-8 text, byte for byte; NULL stays NULL, empty stays empty."""
    col = F.col(value) if isinstance(value, str) else value
    return col.cast("string")


def parse_json(
    text: Column | str, schema: T.StructType | str, corrupt_field: str | None = None
) -> Column:
    """Permissive JSON parse into a struct.

    NULL, empty or blank text (nothing above U+0020) gives a NULL struct.  Text that is not a JSON
    object (malformed, truncated, an array, ``null``, an object followed by more text) gives a
    non-NULL struct of NULLs.  A field whose value does not fit its type is NULL while its siblings
    keep their values.  Names match exactly; unknown fields are ignored.  With ``corrupt_field``
    the struct gains that STRING field, holding the raw text whenever the record did not parse
    cleanly.
    """
    col = F.col(text) if isinstance(text, str) else text
    struct = payload_schema(schema) if isinstance(schema, str) else schema
    # The parser stops after the first object.  Where more could follow, a second parse tells: as
    # the only element of an array, the object must stand alone.
    elements = F.from_json(F.concat(F.lit("["), col, F.lit("]")), T.ArrayType(T.StructType().add("_", "string")))
    followed = ~col.rlike(BLANK_OR_FLAT) & (F.coalesce(F.size(elements), F.lit(0)) != 1)
    whole = F.when(followed, F.lit("not one object")).otherwise(col)
    if corrupt_field is None:
        return F.from_json(whole, struct)
    with_corrupt = T.StructType(struct.fields + [T.StructField(corrupt_field, T.StringType())])
    parsed = F.from_json(whole, with_corrupt, {"columnNameOfCorruptRecord": corrupt_field})
    return F.when(followed, parsed.withField(corrupt_field, col)).otherwise(parsed)


def event_time(epoch_ms: Column) -> Column:
    """Epoch milliseconds as a TIMESTAMP truncated toward zero to whole seconds.

    Pure integer arithmetic on the instant: independent of the session zone and of daylight
    saving (1999 -> 00:00:01, -1500 -> 1969-12-31 23:59:59).  NULL outside the years 1 to 9999,
    as for a value given in nanoseconds.
    """
    held = F.when(epoch_ms.between(FIRST_MILLI, LAST_MILLI), epoch_ms)
    return F.timestamp_millis(held - held % F.lit(1000))


def enqueue_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    micros = F.unix_micros(ts)
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def processed_time() -> Column:
    """Processing time: one value per query (per micro-batch in a stream)."""
    return F.current_timestamp()


def record_id() -> Column:
    """A random version-4 UUID as lower-case text, different on every row."""
    return F.uuid()


def flat_struct_columns(struct_col: str, schema: T.StructType, prefix: str) -> list[Column]:
    """``<prefix>is_null`` plus one column per field, spaces in names made underscores."""
    base = F.col(struct_col)
    cols = [base.isNull().alias(f"{prefix}is_null")]
    for f in schema.fields:
        cols.append(base.getField(f.name).alias(prefix + f.name.replace(" ", "_")))
    return cols
