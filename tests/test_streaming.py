import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kestrel import streaming
from kestrel.plans.statements import statement
from tests.oracle import assert_same

QUERIES = ["sensor_stream_dedup", "sensor_stream_hourly", "sales_stream_daily_totals"]


@pytest.mark.parametrize("name", QUERIES)
def test_stream_result_matches_batch_statement(spark, sf_dir, name):
    assert_same(getattr(streaming, name)(spark, sf_dir), statement(name), sf_dir, tol=1e-9)


@pytest.mark.parametrize("name", ["sensor_stream_dedup", "sales_stream_daily_totals"])
def test_stream_matches_statement_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(streaming, name)(spark, odd_dir), statement(name), odd_dir, tol=1e-9)


def _split_by_arrival(src: str, dst: str, parts: int) -> None:
    table = pq.read_table(src).sort_by([("received_at", "ascending"), ("reading_id", "ascending")])
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(dst, f"sensor_readings_{i:03d}.parquet"))
        # File streams take files in modification order; keep arrival order explicit.
        os.utime(os.path.join(dst, f"sensor_readings_{i:03d}.parquet"), (1_700_000_000 + i, 1_700_000_000 + i))


def test_dedup_survives_restart_and_small_batches(spark, sf_dir):
    run = tempfile.mkdtemp(prefix="stream-restart-")
    table = os.path.join(run, "input")
    src = os.path.join(table, "sensor_readings.parquet")  # a table stored as part files
    os.makedirs(src)
    _split_by_arrival(os.path.join(sf_dir, "sensor_readings.parquet"), src, 6)
    out, ck = os.path.join(run, "out"), os.path.join(run, "ck")
    first_file = os.path.join(src, "sensor_readings_000.parquet")
    later = sorted(f for f in os.listdir(src) if f != "sensor_readings_000.parquet")
    hold = os.path.join(run, "hold")
    os.makedirs(hold)
    for f in later:
        os.replace(os.path.join(src, f), os.path.join(hold, f))
    streaming.run_sensor_dedup(spark, table, out, ck, max_files_per_trigger=1)
    assert os.path.exists(first_file)
    for f in later:
        os.replace(os.path.join(hold, f), os.path.join(src, f))
    result = streaming.run_sensor_dedup(spark, table, out, ck, max_files_per_trigger=1).drop("month")
    assert_same(result, statement("sensor_stream_dedup"), sf_dir)


def test_hours_ignore_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 doesn't exist there on this day.
        rows = spark.sql("SELECT 'm' AS machine_id, TIMESTAMP_NTZ '2024-03-10 02:30:15.5' AS timestamp, 0 AS machine_status")
        hour = streaming.hourly_summary(rows.withColumns(dict.fromkeys(streaming.SENSORS, F.lit(1.0)))).select(F.col("hour").cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert hour == "2024-03-10 02:00:00"


def test_totals_replace_only_changed_groups(spark, tmp_path):
    table = tmp_path / "in" / "daily_sales.parquet"
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    schema = "entry_id long, store_id string, sale_date date, sales double, submitted_at timestamp_ntz"
    rows = [(1, "a", "2024-01-01", 5.0), (2, "b", "2024-01-01", 1.0), (3, "a", "2024-01-02", 2.0), (4, "a", "2024-01-01", 7.0)]
    for part in (rows[:3], rows[3:]):  # the second start resumes and brings a late row
        made = spark.createDataFrame(part, "entry_id long, store_id string, sale_date string, sales double")
        made.selectExpr("entry_id", "store_id", "date(sale_date) sale_date", "sales", "TIMESTAMP_NTZ '2024-02-01 00:00:00' submitted_at").write.mode("append").parquet(str(table))
        source = streaming.table_stream(spark, str(tmp_path / "in"), "daily_sales")
        assert [f.name for f in source.schema.fields] == [c.split()[0] for c in schema.split(", ")]
        streaming._finish(streaming.start_aggregate(streaming.daily_totals(source), out, ck, ["store_id", "sale_date"], "sale_date"))
    found = {(r.store_id, str(r.sale_date)): r.sales_total for r in spark.read.parquet(out).collect()}
    assert found == {("a", "2024-01-01"): 12.0, ("b", "2024-01-01"): 1.0, ("a", "2024-01-02"): 2.0}
