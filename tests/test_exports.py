"""Exports read back equal to what was written."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from carledger import jobs
from carledger.session import new_work_dir
from carledger.sources import export, landing


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _part_files(spark, path):
    folder = export.current(spark, path).removeprefix("file:")
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.startswith("part-"))


def test_reruns_publish_what_the_table_holds(spark):
    day = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([(1, day), (2, day + dt.timedelta(days=1))], "k long, load_date timestamp")
    root = new_work_dir(spark, "test-reruns")
    whole, by_day = f"{root}/whole", f"{root}/by_day"

    def keys():
        return (sorted(r.k for r in export.read_json(spark, whole, rows.schema).collect()),
                sorted(r.k for r in export.read_json_by_day(spark, by_day, "d_", rows.schema).collect()))

    assert keys() == ([], [])
    for table, expected in [(rows.where("k = 1"), [1]), (rows, [1, 2]), (rows, [1, 2]), (rows.limit(0), [])]:
        broken = table.withColumn("k", F.raise_error(F.lit("lost")).cast("long"))
        for write, path in ((export.write_json, whole), (lambda d, p: export.write_json_by_day(d, p, "d_"), by_day)):
            before = keys()
            if expected:
                with pytest.raises(Exception, match="lost"):
                    write(broken, path)
            assert keys() == before
            write(table, path)
        assert keys() == (expected, expected)


def test_json_round_trip_and_empty(spark, sf_tiny):
    raw = landing.raw_header(spark, sf_tiny)
    assert _rows(jobs.export_raw_json(spark, sf_tiny)) == _rows(raw)
    path = os.path.join(new_work_dir(spark, "test-empty"), "out")
    assert export.write_json(raw.limit(0), path) is False
    assert not os.path.exists(path)


def test_by_day_groups(spark, sf_tiny):
    raw = landing.raw_detail(spark, sf_tiny)
    folder = new_work_dir(spark, "test-by-day")
    written = export.write_json_by_day(raw, folder, "acq_")
    assert all(os.path.basename(p).startswith("acq_2026-") for p in written)
    back = export.read_json_by_day(spark, folder, "acq_", raw.schema)
    assert _rows(back.drop("export_date")) == _rows(raw)
    assert back.where("export_date <> to_date(load_date)").count() == 0


@pytest.mark.parametrize("open_days", [2, 400])
def test_tasks_write_straight_to_their_days(spark, monkeypatch, open_days):
    """Rows aren't shuffled to their days: each of the four parts has its own file there, also with more days than open files."""
    monkeypatch.setattr(export, "OPEN_DAYS", open_days)
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    rows = spark.range(0, 400, 1, 4).select("id", F.timestamp_seconds(F.col("id") % 5 * 86400).alias("load_date"))
    folder = new_work_dir(spark, "test-straight")
    written = export.write_json_by_day(rows, folder, "d_")
    assert [sum(f.endswith(".json") for f in os.listdir(p.removeprefix("file:"))) for p in written] == [4] * 5
    back = export.read_json_by_day(spark, folder, "d_", rows.schema)
    assert _rows(back.drop("export_date")) == _rows(rows)
    assert back.where("export_date <> to_date(load_date)").count() == 0
    assert spark.conf.get(setting) == before


def test_sorted_files_are_in_order(spark, sf_tiny):
    raw = landing.raw_detail(spark, sf_tiny)
    path = os.path.join(new_work_dir(spark, "test-sorted"), "out")
    export.write_sorted_json(raw, path, ["load_date", "finnkode", "load_time"])
    rows = []
    for name in _part_files(spark, path):
        rows.extend(spark.read.schema(raw.schema).options(**export.JSON_OPTIONS).json(name).collect())
    assert rows == export.read_json_in_order(spark, path, raw.schema).collect()
    keys = [(r.load_date, r.finnkode, r.load_time) for r in rows]
    assert keys == sorted(keys) and len(rows) == raw.count()


def test_delimited_lines(spark):
    df = spark.createDataFrame([(1, None, 2.4, True, "a|b")], "a bigint, b string, c double, d boolean, e string")
    assert export.delimited_lines(df).first().line == "1|null|2.4|true|a|b"


def test_json_array_files_round_trip(spark, sf_tiny):
    raw = landing.raw_header(spark, sf_tiny)
    path = os.path.join(new_work_dir(spark, "test-arrays"), "out")
    assert export.write_json_arrays(raw, path, rows_per_array=500)
    texts = []
    for name in _part_files(spark, path):
        with open(name, encoding="utf-8") as fh:
            texts.extend(line for line in fh.read().splitlines() if line)
    assert len(texts) >= raw.count() / 500 and all(t.startswith("[") and t.endswith("]") for t in texts)
    assert _rows(export.read_json_arrays(spark, path, raw.schema)) == _rows(raw)


def test_other_source_formats(spark, sf_tiny):
    raw = landing.raw_header(spark, sf_tiny)
    folder = new_work_dir(spark, "test-formats")
    raw.write.options(**export.JSON_OPTIONS).json(os.path.join(folder, "raw_header"))
    back = landing.read_table(spark, folder, "raw_header", fmt="json", options=export.JSON_OPTIONS, schema=raw.schema)
    assert _rows(back) == _rows(raw)
