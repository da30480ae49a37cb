"""Relational tables over JDBC: parameterised reads and appends.

Reads register no global state: the table is passed to ``spark.sql`` as a
DataFrame argument and the parameter as a bound value, never as query text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

STUDENT_ROW = StructType(
    [
        StructField("name", StringType()),
        StructField("age", IntegerType()),
        StructField("school", StringType()),
        StructField("subject", StringType()),
    ]
)

SUBJECT_QUERY = "SELECT name, age, school, subject FROM {students} WHERE subject = :subject"


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int = 1,
) -> DataFrame:
    """Read a JDBC table, split on ``partition_column`` when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column and bounds:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(bounds[0]))
            .option("upperBound", str(bounds[1]))
            .option("numPartitions", str(partitions))
        )
    return reader.load()


def query_students(spark: SparkSession, students: DataFrame, subject: str) -> DataFrame:
    """Students with exactly this subject, bound by name to typed student rows."""
    rows = spark.sql(SUBJECT_QUERY, args={"subject": subject}, students=students)
    return rows.to(STUDENT_ROW)


def append_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
                batch_size: int = 1000) -> None:
    """Append rows with batched parameterised inserts (one connection per partition)."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", str(batch_size))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode("append").save()
