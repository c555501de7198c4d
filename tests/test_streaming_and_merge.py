"""Streaming restarts, exactly-once changelog tables and insert-only merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from campaignkit import jobs, schemas
from campaignkit.plans import catalogue, checks, merge
from campaignkit.sources.tables import Inputs
from campaignkit.streaming import changelog
from campaignkit.streaming import jobs as streams
from tests.compare import diff


def _split_lines(spark, data_dir, folder):
    """Write the smallest order table as two files to stream in two steps."""
    lines = Inputs.load(spark, f"{data_dir}/sf0.001").order_items
    cut = lines.select(F.percentile_approx("ingest_timestamp", 0.5)).first()[0]
    early, late = lines.where(F.col("ingest_timestamp") <= cut), lines.where(F.col("ingest_timestamp") > cut)
    early.coalesce(1).write.parquet(f"{folder}/stage_a")
    late.coalesce(1).write.parquet(f"{folder}/stage_b")
    return lines, early, late


def _move_in(spark, src, dst_dir, name):
    df = spark.read.schema(schemas.ORDER_ITEMS).parquet(src)
    df.coalesce(1).write.parquet(f"{dst_dir}/{name}.tmp")
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.FileSystem.get(spark.sparkContext._jsc.hadoopConfiguration())
    part = [s.getPath() for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(f"{dst_dir}/{name}.tmp"))
            if s.getPath().getName().endswith(".parquet")][0]
    fs.rename(part, jvm.org.apache.hadoop.fs.Path(f"{dst_dir}/order_items_{name}.parquet"))


def test_ingest_survives_restart_without_loss_or_repeat(spark, data_dir, tmp_path):
    lines, _, _ = _split_lines(spark, data_dir, str(tmp_path))
    inbox = str(tmp_path / "order_items.parquet")
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    _move_in(spark, f"{tmp_path}/stage_a", inbox, "a")
    streams.ingest_order_lines(streams.order_line_stream(spark, str(tmp_path)), table, ckpt)
    first = streams.read_ingested(spark, table).count()
    streams.ingest_order_lines(streams.order_line_stream(spark, str(tmp_path)), table, ckpt)
    assert streams.read_ingested(spark, table).count() == first
    _move_in(spark, f"{tmp_path}/stage_b", inbox, "b")
    streams.ingest_order_lines(streams.order_line_stream(spark, str(tmp_path)), table, ckpt)
    got = streams.read_ingested(spark, table).drop("local_date")
    assert got.count() == lines.count()
    assert got.exceptAll(lines).count() == 0 and lines.exceptAll(got).count() == 0


def test_running_shop_sales_match_batch_after_restart(spark, data_dir, tmp_path):
    lines, _, _ = _split_lines(spark, data_dir, str(tmp_path))
    inbox, log, ckpt = str(tmp_path / "order_items.parquet"), str(tmp_path / "log"), str(tmp_path / "ckpt")
    for name in ("a", "b"):
        _move_in(spark, f"{tmp_path}/stage_{name}", inbox, name)
        agg = streams.shop_daily_sales(streams.order_line_stream(spark, str(tmp_path)))
        streams._aggregate_to_changelog(agg, log, ckpt, f"shop_daily_{name}", ["shop_id", "local_date"])
    got = streams.current_state(spark, log, ["shop_id", "local_date"], streams.SHOP_DAILY_COLUMNS)
    want = streams.shop_daily_sales(lines).select(*streams.SHOP_DAILY_COLUMNS)
    assert not diff(got.toPandas(), want.toPandas())


def test_whole_states_replace_old_batches_and_survive_replays(spark, tmp_path):
    path, write = str(tmp_path / "log"), changelog.changelog_writer(str(tmp_path / "log"), ["k"], batches_per_state=2)
    batches = [[(1, 1), (2, 1)], [(1, 2), (3, 2)], [(2, 3)], [(None, 4)]]
    for number in (0, 1, 1, 2, 3, 3):  # a batch may be replayed after a failure
        write(spark.createDataFrame(batches[number], "k long, v long"), number)
    for number in (0, 1, 2):  # the newest whole state holds them
        for old in (tmp_path / "log" / f"batch_id={number}").glob("*.parquet"):
            old.write_bytes(b"unreadable")
    rows = spark.read.schema("k long, v long, batch_id int").parquet(path).where("batch_id = 3")
    assert rows.count() == 1
    state = spark.read.parquet(f"{path}_states/through=3")
    assert {tuple(r) for r in state.collect()} == {(1, 2), (2, 3), (3, 2), (None, 4)}


def test_current_state_joins_the_newest_whole_state_with_later_batches(spark, tmp_path):
    path, write = str(tmp_path / "log"), changelog.changelog_writer(str(tmp_path / "log"), ["k"], batches_per_state=2)
    for number, rows in enumerate([[(1, 1), (2, 1)], [(1, 2)], [(2, 3)]]):
        write(spark.createDataFrame(rows, "k long, v long"), number)
    assert {tuple(r) for r in changelog.current_state(spark, path, ["k"], ["k", "v"]).collect()} == {(1, 2), (2, 3)}


def test_merge_is_idempotent_in_any_split(spark, data_dir, tmp_path):
    lines = Inputs.load(spark, f"{data_dir}/sf0.001").order_items
    dup = lines.union(lines.limit(50))
    a, b = dup.randomSplit([0.5, 0.5], seed=7)
    one, two = str(tmp_path / "one"), str(tmp_path / "two")
    merge.merge_new_lines(dup, one)
    merge.merge_new_lines(b, two)
    merge.merge_new_lines(a, two)
    merge.merge_new_lines(a, two)
    left, right = merge.read_clean_lines(spark, one), merge.read_clean_lines(spark, two)
    assert left.count() == lines.distinct().count() == right.count()
    assert left.exceptAll(right).count() == 0


def test_day_by_day_upsert_equals_batch_state(spark, data_dir):
    snaps = Inputs.load(spark, f"{data_dir}/sf0.001").model_snapshots
    days = [r[0] for r in snaps.select("snapshot_date").distinct().collect()]
    state = None
    for d in sorted(days, reverse=True) + [max(days)]:
        state = catalogue.upsert_model_day(state, snaps.where(F.col("snapshot_date") == d))
    batch = catalogue.model_current_state(snaps)
    assert not diff(state.toPandas(), batch.toPandas())


def test_validation_sets_failing_lines_aside_and_passes_all_on(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    lines, counts = jobs.validated_order_items(spark, root, str(tmp_path / "q"))
    assert lines.exceptAll(Inputs.load(spark, root).order_items).count() == 0 and lines.count() > 0
    rules = {r["rule"]: r["failing_rows"] for r in counts.collect()}
    assert list(rules) == list(checks.VALIDATION_RULES)
    held = spark.read.parquet(str(tmp_path / "q"))
    found = {r[0]: r[1] for r in held.select(F.explode("failed_rules").alias("r")).groupBy("r").count().collect()}
    assert found and found == {rule: n for rule, n in rules.items() if n}


def test_a_table_streams_whole_as_a_file_and_as_a_folder(spark, data_dir, tmp_path):
    lines = Inputs.load(spark, f"{data_dir}/sf0.001").order_items
    lines.repartition(3).write.parquet(str(tmp_path / "order_items.parquet"))
    for name, root in (("file", f"{data_dir}/sf0.001"), ("folder", str(tmp_path))):
        table = str(tmp_path / name)
        streams.ingest_order_lines(streams.order_line_stream(spark, root), table, f"{table}-checkpoint")
        got = streams.read_ingested(spark, table).drop("local_date")
        assert got.count() == lines.count() and got.exceptAll(lines).count() == 0


def test_merging_reads_only_the_dates_of_the_batch(spark, data_dir, tmp_path, monkeypatch):
    lines = Inputs.load(spark, f"{data_dir}/sf0.001").order_items
    path = str(tmp_path / "clean")
    merge.merge_new_lines(lines, path)
    total = merge.read_clean_lines(spark, path).count()
    one_day = merge.read_clean_lines(spark, path).where("local_date = '2026-10-10'").drop("local_date")
    for old in (tmp_path / "clean").glob("local_date=2026-10-2*/*.parquet"):
        old.write_bytes(b"unreadable")  # would fail the merge if it were read
    merge.merge_new_lines(one_day, path)
    assert merge.read_clean_lines(spark, path).where("local_date < '2026-10-20' or local_date >= '2026-10-30'").count() < total
    assert merge.read_clean_lines(spark, path).where("local_date = '2026-10-10'").count() == one_day.count()


def test_kept_state_applies_only_new_days(spark, tmp_path):
    rows = [(1, 1, 1, dt.date(2026, 11, 2)), (2, 0, 1, dt.date(2026, 11, 2)), (1, 0, 1, dt.date(2026, 11, 3))]
    table = spark.createDataFrame(rows, "shop_id long, is_official_shop int, status int, snapshot_date date")
    applied = []

    def upsert(state, days):
        applied.append(sorted({r[0].day for r in days.select("snapshot_date").collect()}))
        return catalogue.upsert_shop_day(state, days)

    folder = str(tmp_path / "state")
    jobs._kept_state(table.where("snapshot_date = '2026-11-02'"), folder, upsert)
    for _ in range(2):
        state = jobs._kept_state(table, folder, upsert)
    assert applied == [[2], [3]]
    assert not diff(state.toPandas(), catalogue.upsert_shop_day(None, table).toPandas())


def test_kept_state_follows_late_backfilled_and_replaced_days(spark, tmp_path):
    day = lambda n: dt.date(2026, 11, n)
    first = [(1, 1, 1, day(3)), (2, 0, 1, day(3)), (1, 0, None, day(4))]
    tables = [
        first,
        first + [(3, 1, 1, day(4))],  # a late row of the newest day
        first + [(3, 1, 1, day(4)), (2, 1, 0, day(2))],  # a day before all others
        [(1, 1, 1, day(3)), (2, 0, 1, day(3)), (1, None, 0, day(4))],  # other values, as many rows
        [(7, 1, 1, day(3))],  # another table
        first,
    ]
    for rows in tables:
        table = spark.createDataFrame(rows, "shop_id long, is_official_shop int, status int, snapshot_date date")
        state = jobs._kept_state(table, str(tmp_path / "state"), catalogue.upsert_shop_day)
        assert not diff(state.toPandas(), catalogue.upsert_shop_day(None, table).toPandas())


def test_report_rerun_replaces_its_partition(spark, data_dir, tmp_path):
    path = str(tmp_path / "report")
    first = jobs.campaign_report_table(spark, f"{data_dir}/sf0.001", path).count()
    again = jobs.campaign_report_table(spark, f"{data_dir}/sf0.001", path).count()
    october = jobs.STANDARD_RUN.replace(campaign_date=dt.date(2026, 10, 10))
    other = jobs.campaign_report_table(spark, f"{data_dir}/sf0.001", path, october)
    assert first == again > 0
    assert spark.read.parquet(path).where(F.col("campaign_date") == dt.date(2026, 11, 11)).count() == first
    assert not diff(other.toPandas(), jobs._report(spark, f"{data_dir}/sf0.001", october).toPandas())
