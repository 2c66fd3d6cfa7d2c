"""Topic sources: a Kafka-compatible broker, or files holding the same record columns.

The broker speaks SASL PLAIN over TLS on port 9093; the user name is the literal
``$ConnectionString`` and the password is the connection string.  Offsets start at the earliest
record and missing offsets are skipped rather than failing the query.  Offline, a folder of
Parquet files with Kafka's seven record columns stands in for the broker: a file stream over it
has the same schema, and its checkpoint records which files were consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

KAFKA_PORT = 9093
PLAIN_LOGIN_MODULE = "org.apache.kafka.common.security.plain.PlainLoginModule"

# Spark's Kafka source record columns.
KAFKA_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

_SECRET_KEY = "kafka.sasl.jaas.config"


def connection_string(namespace_host: str, key_name: str, key_value: str) -> str:
    """A shared-access-key connection string for a Kafka-compatible namespace endpoint."""
    return (
        f"Endpoint=sb://{namespace_host}/;SharedAccessKeyName={key_name};"
        f"SharedAccessKey={key_value}"
    )


def kafka_options(
    namespace_host: str,
    topic: str,
    connection: str,
    starting_offsets: str = "earliest",
    login_module: str = PLAIN_LOGIN_MODULE,
    records_per_batch: int | None = None,
) -> dict[str, str]:
    """Reader options for one topic on a SASL PLAIN / TLS endpoint (port 9093).

    ``records_per_batch`` splits a large backlog into micro-batches, so that a failure repeats one
    of them only; without it everything available makes one batch.
    """
    jaas = (
        f'{login_module} required username="$ConnectionString" password="{connection}";'
    )
    limit = {"maxOffsetsPerTrigger": str(records_per_batch)} if records_per_batch else {}
    return {
        **limit,
        "kafka.bootstrap.servers": f"{namespace_host}:{KAFKA_PORT}",
        "subscribe": topic,
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.security.protocol": "SASL_SSL",
        _SECRET_KEY: jaas,
        "kafka.request.timeout.ms": "60000",
        "kafka.session.timeout.ms": "30000",
        "failOnDataLoss": "false",
        "startingOffsets": starting_offsets,
    }


def redacted(options: dict[str, str]) -> dict[str, str]:
    """The options with the login secret hidden, safe to log."""
    return {k: ("***" if k == _SECRET_KEY else v) for k, v in options.items()}


def read_topic(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Stream a topic from the broker (needs Spark's Kafka connector on the classpath)."""
    return spark.readStream.format("kafka").options(**options).load()


def read_topic_files(
    spark: SparkSession,
    path: str,
    pattern: str | None = None,
    stream: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Kafka-shaped records from Parquet files under ``path`` (a folder or a glob).

    ``pattern`` keeps only files whose names match it.  As a stream it starts with the earliest
    file; a restart on the same checkpoint skips every file already consumed.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.schema(KAFKA_RECORD_SCHEMA)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def show_stream(stream: DataFrame, rows: int = 20, truncate: bool = True):
    """Display a stream's micro-batches on the console, as a notebook view would.

    Each batch shows at most ``rows`` rows, so only that many reach the driver; nothing is
    stored.  Returns the running query; stop it when done.
    """
    return (
        stream.writeStream.format("console")
        .option("numRows", str(rows))
        .option("truncate", str(truncate).lower())
        .start()
    )
