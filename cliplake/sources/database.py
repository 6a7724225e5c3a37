"""JDBC reads and writes, for teams that keep dashboard or account tables in a relational database."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Database:
    """A JDBC database. ``options`` holds the credentials; ``connections`` caps the number of concurrent connections."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def read(self, spark: SparkSession, table: str, partition_column: str) -> DataFrame:
        """Read a table in parallel, partitioned into equal-width ranges of ``partition_column``.

        The column should be an indexed numeric, date or timestamp column.
        """
        read_options = {"url": self.url, "preferTimestampNTZ": "true", **self.options}
        bounds_query = f"SELECT MIN({partition_column}) AS lowest, MAX({partition_column}) AS highest FROM {table}"
        lower_bound, upper_bound = spark.read.load(
            format="jdbc", query=bounds_query, **read_options
        ).first()
        if lower_bound is not None:
            read_options |= {
                "partitionColumn": partition_column,
                "lowerBound": lower_bound,
                "upperBound": upper_bound,
                "numPartitions": self.connections,
            }
        return spark.read.load(format="jdbc", dbtable=table, **read_options)

    def append(self, df: DataFrame, table: str, batch_size: int = 1000) -> None:
        self._write(df, table, "append", batch_size)

    def reload(self, df: DataFrame, table: str, batch_size: int = 1000) -> None:
        """Truncate the table and load ``df``, preserving the table definition and indexes."""
        self._write(df, table, "overwrite", batch_size)

    def _write(self, df: DataFrame, table: str, mode: str, batch_size: int) -> None:
        write_options = {
            "url": self.url,
            "dbtable": table,
            "numPartitions": self.connections,
            **self.options,
        }
        df.write.save(
            format="jdbc",
            mode=mode,
            truncate=True,
            batchsize=batch_size,
            **write_options,
        )
