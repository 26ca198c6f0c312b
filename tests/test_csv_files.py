import pytest
from pyspark.sql import functions as F

from kestrel.sources.csv_files import FORMAT, arrival_report, read_csv, select_key, series_columns
from kestrel.sources.tables import read_table


@pytest.mark.parametrize("source", ["posts", "daily_sales", "sensor_readings"])
def test_tables_survive_csv(spark, odd_dir, tmp_path, source):
    table, path = read_table(spark, odd_dir, source), str(tmp_path / source)
    table.toDF(*[c.upper() for c in table.columns]).write.options(**FORMAT).csv(path)
    loaded = read_csv(spark, path, table.schema)
    assert loaded.dtypes == table.dtypes
    assert loaded.exceptAll(table).isEmpty() and table.exceptAll(loaded).isEmpty()


def test_odd_values_survive_csv(spark, tmp_path):
    # Made-up texts with every character that CSV treats in a special way.
    texts = [' a,"b" ', "x\ny", "x\r\ny", "c\\", '\\"', '"', "#1", "\t", "é🙂", None, " "]
    table = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    table.write.options(**FORMAT).csv(str(tmp_path / "t"))
    assert dict(read_csv(spark, str(tmp_path / "t"), table.schema).collect()) == dict(enumerate(texts))


def test_bad_files_are_errors(spark, tmp_path):
    schema = spark.createDataFrame([], "ticker string, close double").schema
    with pytest.raises(FileNotFoundError):
        read_csv(spark, str(tmp_path / "none.csv"), schema)
    (tmp_path / "empty.csv").write_text("TICKER,CLOSE\n")
    with pytest.raises(ValueError, match="no rows"):
        read_csv(spark, str(tmp_path / "empty.csv"), schema)
    (tmp_path / "prices.csv").write_text("Note,TICKER\nn,AB\n")
    with pytest.raises(ValueError, match="close"):
        read_csv(spark, str(tmp_path / "prices.csv"), schema)
    prices = read_csv(spark, str(tmp_path / "prices.csv"), schema, required=["ticker"])
    assert select_key(prices, "ticker", "AB").count() == 1
    with pytest.raises(ValueError, match="XY"):
        select_key(prices, "ticker", "XY")


def test_report_counts_columns(spark):
    rows = [("a ", 1.5), ("a", float("nan")), ("", 0.0), (None, -0.0)]
    table = spark.createDataFrame(rows, "name string, sales double").withColumn("day", F.lit("2024-01-01").cast("date"))
    assert series_columns(table.schema) == ("day", "sales")
    report = {r["column"]: tuple(r)[2:] for r in arrival_report(table, "shop", measured=True).collect()}
    assert report == {"name": ("", 4, 2, 2, 3), "sales": ("measure", 4, 1, 2, None), "day": ("time", 4, 0, 1, None)}
