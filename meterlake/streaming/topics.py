"""Topic consumers that mirror a table from CDC messages or store JSON messages as rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructField, StructType

from meterlake.operators.changes import decode_messages
from meterlake.operators.messages import from_messages, unusable_messages
from meterlake.plans.mirror import Mirror
from meterlake.streaming.job import StreamJob


def mirror_changes(messages: DataFrame, mirror: Mirror, checkpoint: str) -> StreamJob:
    """Return a job that applies a stream of CDC messages to a mirror, with one merge per micro-batch."""
    return StreamJob(
        decode_messages(messages, mirror.captured), mirror.apply_decoded, checkpoint
    )


def store_messages(
    messages: DataFrame, schema: StructType, location: str, checkpoint: str
) -> DataStreamWriter:
    """Return a stream writer that decodes messages into Parquet. Spark's file sink guarantees exactly-once writes."""
    return (
        from_messages(messages, schema)
        .writeStream.format("parquet")
        .options(path=location, checkpointLocation=checkpoint)
    )


def quarantine_messages(
    messages: DataFrame, schema: StructType, location: str, checkpoint: str
) -> DataStreamWriter:
    """Return an exactly-once stream writer that quarantines messages that cannot be decoded with ``schema``."""
    writer = unusable_messages(messages, schema).writeStream.format("parquet")
    return writer.options(path=location, checkpointLocation=checkpoint)


def read_stored_messages(
    spark: SparkSession, schema: StructType, location: str
) -> DataFrame:
    """Read the rows committed by :func:`store_messages`."""
    return spark.read.schema(
        StructType([StructField("message_key", StringType()), *schema])
    ).parquet(location)
