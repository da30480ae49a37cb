"""Exactly-once appends, replacements and updates in a relational table from a stream.

Each micro-batch is written in parallel by the executors to a staging table
(``<table>_stage_<batch id>``, replaced if it exists).  The driver then runs
one transaction that applies the staged rows and records the stream and batch
in a ledger table; a batch already in the ledger is skipped, so a replayed
batch inserts nothing twice, and another stream's batches are not mistaken for
it.  Only a few statements go through the driver; no rows
do.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from streamkit.streaming import changelog


class JdbcBatchWriter:
    """``foreachBatch`` function applying each batch once to a JDBC table.

    ``statements`` move the staged rows into the target within one
    transaction; they hold ``{stage}`` and ``{table}`` placeholders, see
    ``insert_sql``, ``replace_sql`` and ``update_sql``.
    """

    def __init__(self, url: str, table: str, rows: Callable[[DataFrame], DataFrame], statements: Sequence[str],
                 properties: Mapping[str, str] | None = None, ledger: str | None = None,
                 delivered: str | None = None, connect: Callable[[SparkSession], object] | None = None,
                 write_stage: Callable[[DataFrame, str], None] | None = None):
        """``delivered`` is a folder that notes applied records, so that copies in later batches change nothing.

        ``connect`` and ``write_stage`` replace the JDBC connection and the
        write of the staging table, for stores reached in another way.
        """
        self.delivered = delivered
        self.url = url
        self.table = table
        self.rows = rows
        self.statements = list(statements)
        self.properties = dict(properties or {})
        self.ledger = ledger or f"{table}_batches"
        self.connect = connect or self._connect
        self.write_stage = write_stage or self._write_stage

    def _connect(self, spark: SparkSession):
        props = spark._jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, v)
        return spark._jvm.java.sql.DriverManager.getConnection(self.url, props)

    def _write_stage(self, rows: DataFrame, stage: str) -> None:
        rows.write.format("jdbc").option("url", self.url).option("dbtable", stage).options(**self.properties).mode("overwrite").save()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"
        key = f"stream_id = '{stream}' AND batch_id = {int(batch_id)}"
        stage = f"{self.table}_stage_{stream.replace('-', '')[:12]}_{batch_id}"
        number = changelog.batch_number(spark, self.delivered, batch_id) if self.delivered else 0
        conn = self.connect(spark)
        try:
            conn.createStatement().execute(
                f"CREATE TABLE IF NOT EXISTS {self.ledger} (stream_id VARCHAR(64), batch_id BIGINT, PRIMARY KEY (stream_id, batch_id))")
            seen = conn.createStatement().executeQuery(
                f"SELECT COUNT(*) FROM {self.ledger} WHERE {key}")
            seen.next()
            if seen.getLong(1) > 0:
                if self.delivered:
                    changelog.note_deliveries(batch, self.delivered, number)
                return
            fresh = changelog.first_deliveries(batch, self.delivered, number) if self.delivered else batch
            self.write_stage(self.rows(fresh), stage)
            conn.setAutoCommit(False)
            try:
                st = conn.createStatement()
                for statement in self.statements:
                    st.execute(statement.format(stage=stage, table=self.table))
                st.execute(f"INSERT INTO {self.ledger} (stream_id, batch_id) VALUES ('{stream}', {int(batch_id)})")
                conn.commit()
            except Exception:
                conn.rollback()
                raise
            conn.setAutoCommit(True)
            conn.createStatement().execute(f"DROP TABLE {stage}")
            if self.delivered:
                changelog.note_deliveries(batch, self.delivered, number)
        finally:
            conn.close()


def insert_sql(columns: Sequence[str]) -> list[str]:
    """Append every staged row."""
    cols = ", ".join(columns)
    return [f"INSERT INTO {{table}} ({cols}) SELECT {cols} FROM {{stage}}"]


def _same_key(keys: Sequence[str]) -> str:
    return " AND ".join(f"{{stage}}.{k} = {{table}}.{k}" for k in keys)


def replace_sql(columns: Sequence[str], keys: Sequence[str]) -> list[str]:
    """Replace whole rows by key and add those that are new; the stage holds one row per key."""
    return [f"DELETE FROM {{table}} WHERE EXISTS (SELECT 1 FROM {{stage}} WHERE {_same_key(keys)})", *insert_sql(columns)]


def update_sql(columns: Sequence[str], keys: Sequence[str]) -> list[str]:
    """Set ``columns`` of the rows that exist and add none; the stage holds one row per key."""
    found = f"FROM {{stage}} WHERE {_same_key(keys)}"
    values = ", ".join(f"{c} = (SELECT {{stage}}.{c} {found})" for c in columns)
    return [f"UPDATE {{table}} SET {values} WHERE EXISTS (SELECT 1 {found})"]
