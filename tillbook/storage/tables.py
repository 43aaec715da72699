"""Date-partitioned Parquet tables and CSV exports that any Spark job can read."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from typing import ClassVar

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.days import create_days_df
from tillbook.functions import delimited
from tillbook.schemas import LONG, DATE, STRING, columns
from tillbook.storage import files

# CSV export dialect: semicolon-delimited UTF-8, with doubled quotes and whitespace preserved.
CSV_DIALECT = {
    "sep": ";",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
_CSV_WITH_HEADER = {**CSV_DIALECT, "header": "true", "multiLine": "true"}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(null_columns).filter(F.lit(False))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match the order and types of `schema`, ignoring nullability."""
    return df.select(
        [F.col(field.name).cast(field.dataType.simpleString()) for field in schema]
    )


@dataclass(frozen=True)
class DatePartitionedDataset:
    """A dataset stored under `path` and partitioned by the date column `partition`."""

    spark: SparkSession
    path: str
    schema: StructType
    partition: str = "batch_date"

    file_format: ClassVar[str] = "parquet"
    file_options: ClassVar[Mapping[str, str]] = {}

    def exists(self) -> bool:
        """Check whether the dataset path exists."""
        return files.exists(self.spark, self.path)

    def days(self) -> list[date]:
        """Return the dates that have a partition directory."""
        prefix = f"{self.partition}="
        names = sorted(files.list_visible_names(self.spark, self.path))
        return [
            date.fromisoformat(n.removeprefix(prefix))
            for n in names
            if n.startswith(prefix)
        ]

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the dataset. If `days` is given, other partitions are pruned before file listing."""
        reader = self.spark.read.format(self.file_format).options(**self.file_options)
        return self._load(reader, self.schema, days)

    def _folder(self, day: date) -> str:
        return f"{self.path}/{self.partition}={day.isoformat()}"

    def _load(
        self, reader: DataFrameReader, schema: StructType, days: Collection[date] | None
    ) -> DataFrame:
        existing_days = self.days()
        partition_dirs = [
            self._folder(day) for day in existing_days if days is None or day in days
        ]
        if not partition_dirs:
            return create_empty_df(self.spark, schema)
        paths = (
            self.path if len(partition_dirs) == len(existing_days) else partition_dirs
        )
        return (
            reader.schema(schema)
            .option("basePath", self.path)
            .load(paths)
            .select(schema.names)
        )

    def _save(self, writer: DataFrameWriter, mode: str) -> None:
        writer = writer.mode(mode).option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(self.partition).save(self.path)


class DatePartitionedTable(DatePartitionedDataset):
    """A Parquet table partitioned by date, created on first write."""

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table."""
        self._save(self._writer(df), "append")

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
        self._save(self._writer(df), "overwrite")

    def replace(self, df: DataFrame, days: Collection[date]) -> None:
        """Overwrite the partitions present in `df` and truncate any other partitions in `days`."""
        partition_dirs = [self._folder(day) for day in self.days() if day in days]
        old_file_by_dir = {
            directory: next(files.list_visible_names(self.spark, directory), None)
            for directory in partition_dirs
        }
        self.overwrite(df)
        for directory, name in old_file_by_dir.items():
            if name and files.exists(self.spark, f"{directory}/{name}"):
                self._write_nothing(directory)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Build a writer, rebalancing to avoid small files and split large dates across tasks."""
        df = conform_to_schema(df, self.schema).hint("rebalance", self.partition)
        return df.write.format(self.file_format).options(**self.file_options)

    def _write_nothing(self, directory: str) -> None:
        """Truncate `directory` with an empty partitioned write, which produces no data files."""
        writer = create_empty_df(self.spark, self.schema).write.partitionBy(
            self.partition
        )
        writer.option("partitionOverwriteMode", "static").parquet(
            directory, "overwrite"
        )


class CsvExport(DatePartitionedTable):
    """A CSV export with headers, where the number of files per date scales with data size."""

    file_format = "csv"
    file_options = _CSV_WITH_HEADER


@dataclass(frozen=True)
class CsvReport(DatePartitionedDataset):
    """Exactly one sorted CSV file per date. A single task writes each, so use it for aggregates."""

    sort_by: tuple[str, ...] = ()

    file_format = "csv"
    file_options = _CSV_WITH_HEADER

    def replace(self, df: DataFrame, days: Collection[date]) -> None:
        """Write one file for each date in `days`, which must include all dates in `df`.

        Spark writes no file for an empty partition, so the header is added as a data row.
        """
        column_names = [name for name in self.schema.names if name != self.partition]
        headers = create_days_df(self.spark, days, self.partition).withColumns(
            {"_place": F.lit(None), **{name: F.lit(name) for name in column_names}}
        )
        records = df.select(
            self.partition,
            F.struct(*self.sort_by).alias("_place"),
            *[F.col(name).cast(STRING) for name in column_names],
        )
        sorted_df = (
            headers.unionByName(records)
            .repartition(self.spark.sparkContext.defaultParallelism, self.partition)
            .sortWithinPartitions(self.partition, "_place")
            .drop("_place")
        )
        writer = sorted_df.write.format("csv").options(
            **CSV_DIALECT, maxRecordsPerFile=0
        )
        self._save(writer, "overwrite")

    def file_of(self, day: date) -> str:
        """Return the path of the CSV file in an existing date partition."""
        (name,) = files.list_visible_names(self.spark, self._folder(day))
        return f"{self._folder(day)}/{name}"

    def lines(self, days: Collection[date] | None = None) -> DataFrame:
        """Return the raw CSV records of each file, numbered from 1."""
        schema = columns(value=STRING, **{self.partition: DATE})
        raw_files = self._load(
            self.spark.read.format("text").option("wholetext", True), schema, days
        )
        records = delimited.records(F.col("value"), CSV_DIALECT["sep"])
        return raw_files.select(self.partition, F.posexplode(records)).select(
            self.partition,
            (F.col("pos") + 1).cast(LONG).alias("line_no"),
            F.col("col").alias("line_text"),
        )
