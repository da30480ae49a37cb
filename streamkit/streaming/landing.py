"""Landing raw topic envelopes in a folder partitioned by broker date."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from streamkit.functions.time import utc_text
from streamkit.sources.tables import ENVELOPE
from streamkit.streaming import changelog
from streamkit.streaming.jobs import checkpoint_for
from streamkit.streaming.sources import read_topic_stream

LANDED = StructType(list(ENVELOPE.fields) + [StructField("dt", StringType())])


def land_raw(spark: SparkSession, sources: Sequence[str], group: str, target: str,
             checkpoint_root: str | None = None, available_now: bool = False, trigger_ms: int = 500,
             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Land envelopes of every source once each, in folders by broker date (``dt=yyyy-MM-dd``) and batch.

    A redelivered copy is known by its identity and not by its age, so a
    record that arrives late for the first time is landed like any other.
    """
    streams = [read_topic_stream(spark, s, group, max_files_per_trigger=max_files_per_trigger) for s in sources]
    union = streams[0]
    for s in streams[1:]:
        union = union.unionByName(s)

    state = os.path.join(target, "_state")

    def write(batch: DataFrame, batch_id: int) -> None:
        number = changelog.batch_number(spark, state, batch_id)
        if changelog.committed(spark, changelog.batch_folder(state, "delivered", number)):
            return
        fresh = changelog.first_deliveries(batch, state, number).dropDuplicates(changelog.IDENTITY)
        # A batch that is delivered again replaces its own folders only.
        (fresh.withColumn("dt", utc_text(F.col("timestamp"), "yyyy-MM-dd")).withColumn("batch_id", F.lit(number))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt", "batch_id").parquet(target))
        changelog.note_deliveries(batch, state, number)

    return changelog.start(union, write, checkpoint_for(spark, group, checkpoint_root), trigger_ms, available_now)


def landed(spark: SparkSession, target: str) -> DataFrame:
    """The landed rows."""
    return spark.read.schema(LANDED).parquet(target).select(*LANDED.names)
