"""Warehouse tables: a JDBC database when a URL is given, else a Parquet table folder."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass
class Warehouse:
    """Where warehouse tables live: ``jdbc_url`` (with ``properties``) or a ``path`` folder."""

    path: str | None = None
    jdbc_url: str | None = None
    properties: dict[str, str] = field(default_factory=dict)

    def _table_path(self, table: str) -> str:
        return f"{self.path.rstrip('/')}/{table}"

    def refresh(self, df: DataFrame, table: str, batch_size: int = 10000) -> None:
        """Replace the table's rows: create if absent, else truncate and insert."""
        if self.jdbc_url:
            (
                df.write.mode("overwrite").format("jdbc")
                .option("url", self.jdbc_url).option("dbtable", table)
                .option("truncate", "true").option("batchsize", str(batch_size))
                .options(**self.properties).save()
            )
        else:
            df.write.mode("overwrite").parquet(self._table_path(table))

    def replace_batch(self, df: DataFrame, table: str, batch_id: int) -> None:
        """Append one micro-batch tagged with its id; a replay replaces that batch's rows."""
        tagged = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        if self.jdbc_url:
            spark = df.sparkSession
            if self._has_table(spark, table) and not self.read(spark, table).where(F.col("batch_id") == batch_id).isEmpty():
                self._delete_batch(spark, table, batch_id)
            (
                tagged.write.mode("append").format("jdbc")
                .option("url", self.jdbc_url).option("dbtable", table)
                .options(**self.properties).save()
            )
        else:
            tagged.drop("batch_id").write.mode("overwrite").parquet(
                f"{self._table_path(table)}/batch_id={batch_id}"
            )

    def _connect(self, spark: SparkSession):
        props = spark._jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, v)
        return spark._jvm.java.sql.DriverManager.getConnection(self.jdbc_url, props)

    def _has_table(self, spark: SparkSession, table: str) -> bool:
        """What the database's catalog says; a failing connection is an error, not a missing table."""
        conn = self._connect(spark)
        try:
            found = conn.getMetaData().getTables(None, None, "%", None)
            while found.next():
                if found.getString("TABLE_NAME").lower() == table.split(".")[-1].strip('"`').lower():
                    return True
            return False
        finally:
            conn.close()

    def _delete_batch(self, spark: SparkSession, table: str, batch_id: int) -> None:
        jvm = spark._jvm
        # The column was created by Spark's writer, which quotes names the way the dialect does.
        column = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.jdbc_url).quoteIdentifier("batch_id")
        conn = self._connect(spark)
        try:
            stmt = conn.prepareStatement(f"DELETE FROM {table} WHERE {column} = ?")
            stmt.setLong(1, int(batch_id))
            stmt.executeUpdate()
        finally:
            conn.close()

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        if self.jdbc_url:
            return (
                spark.read.format("jdbc").option("url", self.jdbc_url)
                .option("dbtable", table).options(**self.properties).load()
            )
        return spark.read.parquet(self._table_path(table))
