"""Exports that span files, lack a column or empty a month, and text with outer spaces."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rosterlens.plans import refresh
from rosterlens.sources.csv_files import read_semicolon_csv, write_semicolon_csv
from rosterlens.sources.tables import read_table
from rosterlens.streaming.snapshot_stream import start_snapshot_stream
from rosterlens.warehouse import Warehouse


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_months_may_span_batches(spark, sf0001, tmp_path):
    exports = read_table(spark, sf0001, "roster_export")
    lookups = read_table(spark, sf0001, "name_lexicon"), read_table(spark, sf0001, "name_overrides")
    batch, stream = (Warehouse(spark, str(tmp_path / name)) for name in ("batch", "stream"))
    for warehouse in (batch, stream):
        warehouse.replace(read_table(spark, sf0001, "roster"), "roster")
    refresh.monthly_refresh(batch, exports, *lookups)
    exports.repartition(3).write.parquet(str(tmp_path / "landing"))
    start_snapshot_stream(spark, stream, str(tmp_path / "landing"), str(tmp_path / "progress"), *lookups, max_files_per_trigger=1).awaitTermination()
    for name in refresh.REFRESHED_TABLES:
        assert rows(stream.read(name)) == rows(batch.read(name)), name


def test_export_without_a_column_is_refused(spark, sf0001, tmp_path):
    read_table(spark, sf0001, "roster_export").drop("team").write.parquet(str(tmp_path / "roster_export.parquet"))
    with pytest.raises(ValueError, match="team"):
        read_table(spark, str(tmp_path), "roster_export")


def test_month_without_rows_becomes_empty(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    first, second = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    warehouse.replace(spark.createDataFrame([(m, "A", 1, 1, 0) for m in (first, second)], "month date, area string, n_total long, n_female long, n_unknown long"), "area_stats")
    left = warehouse.replace_months(warehouse.read("area_stats").where(F.lit(False)), "area_stats", [second])
    assert [r.month for r in left.collect()] == [first]


def test_counts_have_a_row_for_an_empty_table(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "wh"))
    warehouse.declare(["area_stats"])
    assert rows(refresh.table_row_counts(warehouse, ["area_stats"])) == [("area_stats", 0)]


def test_outer_spaces_survive_text_files(spark, tmp_path):
    df = spark.createDataFrame([(" 1.2.2020", "x "), ("", None)], "a string, b string")
    write_semicolon_csv(df, str(tmp_path / "out"))
    assert rows(read_semicolon_csv(spark, str(tmp_path / "out"), df.schema)) == rows(df)
