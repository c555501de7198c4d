"""Jobs run again: changed inputs give new results, unchanged ones cost nothing."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import shutil

import pytest

from pyspark.sql import functions as F

from campaignkit import jobs, schemas
from campaignkit.plans import catalogue, report
from campaignkit.plans.report import report_table_schema
from campaignkit.sources.tables import contents_version, read_table


@pytest.fixture
def inputs_copy(data_dir, tmp_path):
    """A copy of the smallest input tables that a test may change."""
    for name in schemas.INPUTS:
        shutil.copy(f"{data_dir}/sf0.001/{name}.parquet", tmp_path)
    return str(tmp_path)


def _rewrite(spark, folder: str, name: str, change) -> None:
    """Replace a one-file table by what ``change`` makes of it."""
    made = f"{folder}/new_{name}"
    change(read_table(spark, folder, name)).coalesce(1).write.parquet(made)
    part = next(f for f in os.listdir(made) if f.endswith(".parquet"))
    os.replace(f"{made}/{part}", f"{folder}/{name}.parquet")


def _orders(rows) -> float:
    return rows.agg(F.sum("total_order")).first()[0] or 0.0


def test_contents_version_notices_every_kind_of_change(spark, tmp_path):
    folder = tmp_path / "order_items.parquet"
    spark.range(3).coalesce(1).write.parquet(str(folder))
    seen = [contents_version(spark, str(tmp_path), ["order_items"])]
    assert contents_version(spark, str(tmp_path), ["order_items"]) == seen[0]
    spark.range(3).coalesce(1).write.mode("append").parquet(str(folder))
    seen.append(contents_version(spark, str(tmp_path), ["order_items"]))
    os.utime(next(folder.glob("*.parquet")), (1, 1))
    seen.append(contents_version(spark, str(tmp_path), ["order_items"]))
    next(folder.glob("*.parquet")).unlink()
    seen.append(contents_version(spark, str(tmp_path), ["order_items"]))
    assert all(one != other for one, other in itertools.pairwise(seen))


def test_rewritten_order_lines_replace_merged_and_streamed_ones(spark, inputs_copy):
    def results():
        return [jobs.order_lines_dedup_merge(spark, inputs_copy).count(),
                jobs.order_lines_stream_ingest(spark, inputs_copy).count(),
                jobs.streaming_shop_daily_sales(spark, inputs_copy).agg(F.sum("lines")).first()[0]]

    before = results()
    assert results() == before
    _rewrite(spark, inputs_copy, "order_items", lambda lines: lines.where("order_id % 3 = 0"))
    lines = read_table(spark, inputs_copy, "order_items")
    assert results() == [lines.distinct().count(), lines.count(), lines.count()] != before


def test_kept_states_read_only_new_files(spark, data_dir, tmp_path, monkeypatch):
    days = read_table(spark, f"{data_dir}/sf0.001", "shop_snapshots").withColumn("day", F.dayofmonth("snapshot_date"))
    table, read = str(tmp_path / "shop_snapshots.parquet"), []
    row_sums = jobs._row_sums
    monkeypatch.setattr(jobs, "_row_sums", lambda rows, *keys: read.append(len(rows.inputFiles())) or row_sums(rows, *keys))

    def add(condition: str, mode: str = "append"):
        days.where(condition).drop("day").coalesce(1).write.mode(mode).parquet(table)

    def is_current() -> bool:
        kept = jobs._kept_state(
            read_table(spark, str(tmp_path), "shop_snapshots"), str(tmp_path / "state"), catalogue.upsert_shop_day,
            jobs._known_day_contents(spark, str(tmp_path), "shop_snapshots", str(tmp_path / "state")))
        plain = catalogue.upsert_shop_day(None, spark.read.parquet(table))
        return kept.exceptAll(plain).isEmpty() and plain.exceptAll(kept).isEmpty()

    add("day = 3 and shop_id % 2 = 0")
    assert is_current() and read == [1]
    add("day = 4")
    assert is_current() and is_current() and read == [1, 1]
    add("day = 2")  # an earlier day comes late, and so do rows of a known one
    add("day = 3 and shop_id % 2 = 1")
    assert is_current() and read == [1, 1, 2]
    add("day = 3", "overwrite")
    assert is_current() and read == [1, 1, 2, 1]


def test_scheduled_runs_keep_their_own_rows(spark, data_dir, tmp_path):
    root, table = f"{data_dir}/sf0.001", str(tmp_path / "runs")
    morning, noon, early = dt.datetime(2026, 11, 5, 9), dt.datetime(2026, 11, 5, 12), dt.datetime(2026, 10, 1, 9)
    rows = jobs.run_scheduled_reports(spark, root, table, [morning, noon, early]).cache()
    assert {r[0] for r in rows.select("run_time").distinct().collect()} == {"2026-11-05 09:00", "2026-11-05 12:00"}
    rest = [c for c in rows.columns if c not in ("run_time", "is_in_shop_negative")]
    one, other = (rows.where(F.col("run_time").endswith(hour)).select(rest) for hour in ("09:00", "12:00"))
    assert one.count() > 0 and one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()
    single = jobs._report(spark, root, jobs.STANDARD_RUN.replace(as_of=morning))
    assert rows.where(F.col("run_time").endswith("09:00")).drop("run_time").exceptAll(single).isEmpty()
    again = jobs.run_scheduled_reports(spark, root, table, [noon])
    assert again.count() == other.count()
    assert jobs.read_runs(spark, table).count() == rows.count()
    assert jobs.run_scheduled_reports(spark, root, table).count() == 0  # no snapshot for the day of the wall clock


def test_scheduled_runs_of_one_date_share_all_but_the_penalties(spark, data_dir, tmp_path, monkeypatch):
    root, built = f"{data_dir}/sf0.001", []
    plain = report.campaign_report
    monkeypatch.setattr(report, "campaign_report", lambda inputs, params, *cells, **named: built.append(params) or plain(inputs, params, *cells, **named))
    times = [dt.datetime(2026, 11, 5, hour) for hour in (9, 12)]
    shops = [r[0] for r in plain(jobs.Inputs.load(spark, root), jobs.STANDARD_RUN).select("shopid").distinct().orderBy("shopid").limit(3).collect()]
    penalties = [(shops[0], "2026-11-03", "2026-11-03"), (shops[1], "2026-11-04", "2026-11-04"), (shops[2], "2026-11-01", "2026-11-09")]
    inputs = jobs.Inputs.load(spark, root).replace(
        shop_penalties=spark.createDataFrame(penalties, "shop_id long, start_date string, end_date string"))
    monkeypatch.setattr(jobs.Inputs, "load", lambda *_: inputs)
    rows = jobs.run_scheduled_reports(spark, root, str(tmp_path / "runs"), times).where("is_in_shop_negative = 1")
    assert {tuple(r) for r in rows.select(F.substring("run_time", 12, 2), "shopid").distinct().collect()} == {
        ("09", shops[0]), ("09", shops[2]), ("12", shops[1]), ("12", shops[2])}
    assert len(built) == 1
