"""CSV and JSON I/O. Each dataset is a folder of part files whose names sort in row order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType, TimestampType

from junctionflow.config import TIME_ZONE
from junctionflow.functions.clock import JSON_TIMESTAMP_OPTIONS, local_time_text

# Standard CSV: minimal quoting, embedded quotes doubled, and whitespace preserved.
CSV_DIALECT = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_CSV_FILE_OPTIONS = {**CSV_DIALECT, "header": "true", "lineSep": "\n"}


def _format_csv_field(field: StructField, zone: str) -> Column:
    column = F.col(field.name)
    if isinstance(field.dataType, TimestampType):
        return F.when(column.isNotNull(), local_time_text(column, zone)).alias(
            field.name
        )
    if isinstance(field.dataType, BooleanType):
        return F.when(column, "True").when(~column, "False").alias(field.name)
    return column


def write_csv(
    rows: DataFrame,
    folder: str,
    name: str,
    zone: str = TIME_ZONE,
    split_by: str | None = None,
) -> str:
    """Write `<folder>/<name>.csv`, overwriting any existing output, and return its path.

    Timestamps are written in local time with a UTC offset, and booleans as `True` or `False`.
    An empty DataFrame produces only a header. `split_by` partitions the output by that column.
    """
    path = f"{folder}/{name}.csv"
    writer = rows.select(
        *[_format_csv_field(field, zone) for field in rows.schema]
    ).write
    if split_by:
        writer = writer.partitionBy(split_by)
    writer.options(**_CSV_FILE_OPTIONS).csv(path, mode="overwrite")
    return path


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read the output of `write_csv`, failing on records that do not match the schema.

    CSV cannot distinguish empty strings from nulls, so both are read as empty strings.
    """
    reader = spark.read.schema(schema).options(**_CSV_FILE_OPTIONS)
    return reader.csv(path, multiLine=True, mode="FAILFAST").fillna("")


def write_json(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write `<folder>/<name>.json`, overwriting any existing output, and read it back.

    Each row is written as one object, with explicit nulls and microsecond-precision timestamps.
    """
    path = f"{folder}/{name}.json"
    rows.write.options(**JSON_TIMESTAMP_OPTIONS).json(
        path, mode="overwrite", ignoreNullFields=False
    )
    reader = rows.sparkSession.read.schema(rows.schema).options(
        **JSON_TIMESTAMP_OPTIONS
    )
    return reader.json(path, mode="FAILFAST")
