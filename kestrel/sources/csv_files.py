"""Typed tables from CSV files, with checked headers, and a report of what arrived."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, FloatType, StringType, StructField, StructType, TimestampNTZType, TimestampType

from kestrel.sources.tables import require_columns

#: Quotes are doubled, spaces kept and times written to the microsecond, so that values survive.
FORMAT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
TIMES = (DateType, TimestampType, TimestampNTZType)
MEASURE_WORDS = ("sale", "revenue", "order")


def read_csv(spark: SparkSession, path: str, schema: StructType, required: list[str] | None = None) -> DataFrame:
    """A CSV file, or a folder of part files with equal headers, as a table.

    Column names are lower-cased and take their types from ``schema``, whatever their order;
    columns it doesn't name are text. A missing file, one without rows and a missing required
    column (by default, any of the schema) are errors. Line breaks inside values are kept, for
    which Spark reads each part file in one task: large tables should come in many."""
    reader = spark.read.options(**FORMAT, multiLine=True)
    try:
        header = reader.csv(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(path) from error
        raise
    names = [name.strip().lower() for name in header.columns]
    if header.isEmpty():
        raise ValueError(f"no rows in {path}")
    types = {field.name: field.dataType for field in schema}
    table = reader.schema(StructType([StructField(name, types.get(name, StringType())) for name in names])).csv(path)
    return require_columns(table, schema.names if required is None else required)


def select_key(table: DataFrame, column: str, value: str) -> DataFrame:
    """The rows of one key, such as a ticker's prices; a key without rows is an error."""
    rows = table.where(F.col(column) == value)
    if rows.isEmpty():
        raise ValueError(f"no rows with {column} {value!r}")
    return rows


def series_columns(schema: StructType) -> tuple[str | None, str | None]:
    """The time column (the first date or timestamp) and the measure (the first other column
    named for sales, revenue or orders) of a time series."""
    time = next((f.name for f in schema if isinstance(f.dataType, TIMES)), None)
    others = (f.name for f in schema if not isinstance(f.dataType, TIMES))
    return time, next((name for name in others if any(word in name.lower() for word in MEASURE_WORDS)), None)


def arrival_report(table: DataFrame, source: str, measured: bool = False) -> DataFrame:
    """Per column: its role, and counts of rows, nulls, distinct values and text characters.

    Empty text and NaN count as null. ``measured`` marks the measure of a time series. Values
    are counted before columns are, so a frequent value is summed up next to the data."""
    time, measure = series_columns(table.schema)
    values = []
    for field in table.schema:
        value = F.col(field.name)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            value = F.nanvl(value, F.lit(None)) + 0.0  # one zero, not two
        role = "time" if field.name == time else "measure" if measured and field.name == measure else ""
        is_text = isinstance(field.dataType, StringType)
        values.append(F.struct(F.lit(field.name).alias("column"), F.lit(role).alias("role"), F.lit(is_text).alias("is_text"), F.nullif(value.cast("string"), F.lit("")).alias("value")))
    counts = table.select(F.inline(F.array(*values))).groupBy("column", "role", "is_text", "value").agg(F.count("*").alias("n"))
    characters = F.when(F.col("is_text"), F.coalesce(F.sum(F.length("value") * F.col("n")), F.lit(0)))
    return counts.groupBy("column", "role", "is_text").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
        characters.cast("long").alias("characters"),
    ).select(F.lit(source).alias("source"), "column", "role", "rows", "nulls", "distinct_values", "characters")
