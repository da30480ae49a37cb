"""Publishing rows to a topic as keyless JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.functions.time import utc_text_to_ms

# Producer settings: wait for all in-sync replicas, retry a failed send once.
PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.retries": "1"}

STUDENT_TABLE = "name string, age int, school string, subject string, replace_into_time string"


def student_messages(students: DataFrame, topic: str) -> DataFrame:
    """One message per row: ``topic``, a null key and the JSON value.

    Null columns are left out of the object; ``time`` is the row's
    ``replace_into_time`` (UTC) in epoch milliseconds.
    """
    body = F.struct(
        F.col("name"), F.col("age"), F.col("school"), F.col("subject"),
        utc_text_to_ms(F.col("replace_into_time")).alias("time"),
    )
    return students.select(
        F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"), F.to_json(body).alias("value")
    )


def publish(messages: DataFrame, bootstrap_servers: str, checkpoint: str, trigger_ms: int = 500,
            available_now: bool = False):
    """Write a streaming DataFrame of messages to Kafka; the checkpoint stops a restart republishing."""
    writer = (
        messages.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("checkpointLocation", checkpoint)
    )
    for k, v in PRODUCER_OPTIONS.items():
        writer = writer.option(k, v)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{trigger_ms} milliseconds")
    return writer.start()


def publish_students(spark: SparkSession, source: str, group: str, target: str, topic: str,
                     checkpoint_root: str | None = None, available_now: bool = False,
                     max_files_per_trigger: int | None = None):
    """Publish student table rows arriving as Parquet files under ``source`` as keyless JSON messages.

    ``target`` is ``kafka://<bootstrap servers>`` for a broker, or a folder
    where the messages land as Parquet (the file sink's log, like the
    checkpoint for Kafka, keeps a restart from writing a finished batch again).
    """
    from streamkit.streaming.jobs import checkpoint_for
    from streamkit.streaming.sources import KAFKA_PREFIX

    reader = spark.readStream.schema(STUDENT_TABLE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    messages = student_messages(reader.parquet(source), topic)
    checkpoint = checkpoint_for(spark, group, checkpoint_root)
    if target.startswith(KAFKA_PREFIX):
        return publish(messages, target[len(KAFKA_PREFIX):], checkpoint, available_now=available_now)
    writer = messages.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="500 milliseconds")
    return writer.start()
