"""Rows are shuffled no more often, and no wider, than their result needs."""

import re
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from ledgerhouse.operators.dedup import latest_per_key
from ledgerhouse.operators.keys import rank_within
from ledgerhouse.operators.versions import changed_rows, current_rows
from ledgerhouse.plans import lookback, parking, pipeline, repair, silver
from ledgerhouse.sources.feeds import Feeds
from ledgerhouse.sources.schemas import FEED_SCHEMAS
from ledgerhouse.sources.sinks import Warehouse

NOW = datetime(2024, 1, 5)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(df):
    return len(re.findall(r"Exchange (?:hash|range|single)", plan(df)))


def test_newest_row_holds_each_value_once(spark):
    rows = spark.createDataFrame([(1, "a", 5), (1, "b", 5), (None, "c", 1)], "k int, v string, t int")
    newest = latest_per_key(rows, ["k"], ["t", "v"])
    assert sorted(map(tuple, newest.collect()), key=str) == [(1, "b", 5), (None, "c", 1)]
    assert "_row" not in plan(newest)


def test_keys_of_stored_rows_need_no_shuffle(spark):
    rows = spark.range(100).select(F.col("id").alias("k"), F.lit(1).alias("v"))
    first = changed_rows(rows, None, ["k"], "key", in_place=True)
    assert exchanges(first) == 0
    assert first.select("key").distinct().count() == 100 and first.agg(F.min("key")).first()[0] > 0


def test_current_rows_read_only_what_is_asked(spark):
    versions = spark.createDataFrame([(1, "a", "x", 1, False), (1, "b", "y", 2, False), (2, "c", "z", 2, True)],
                                     "k int, v string, w string, change_seq long, is_removed boolean")
    assert [tuple(r) for r in current_rows(versions, ["k"], ["v"]).collect()] == [(1, "b")]


def test_ranks_follow_null_keys_and_far_ranges(spark):
    rows = spark.createDataFrame([(k, n) for k in ("a", None) for n in (5, 1, 3000, 2000)], "k string, n int")
    got = {(r.k, r.n): r.r for r in rank_within(rows, ["k"], "n", "r").collect()}
    assert got == {(k, n): i for k in ("a", None) for i, n in enumerate((1, 5, 2000, 3000), 1)}


def test_documents_are_compared_with_one_shuffle(spark):
    rows = spark.createDataFrame([("1", NOW, NOW)], "document_key string, _changed timestamp_ntz, landed_at timestamp_ntz")
    rows = rows.withColumn("_content", F.unhex(F.md5("document_key")))
    assert exchanges(repair.compare(rows, rows.limit(0))) <= 2  # the empty side's limit is the other


def test_runs_count_missed_and_loaded_copies_once(spark):
    d = lambda month, day: datetime(2024, month, day)
    schema = FEED_SCHEMAS["stock_readings"]
    row = lambda name, changed, landed: (name, "SKU1", "WH1", None, None, None, None, changed, changed, landed)
    rows = [row("a", d(3, 1), d(3, 2)), row("b", d(1, 1), d(4, 2)), row("c", d(4, 1), d(4, 2))]
    feed = spark.createDataFrame(rows + rows, schema)
    log = lookback.catch_up(Warehouse(spark, tempfile.mkdtemp(prefix="runs-test-")), feed, "stock_readings", "updated_at", days=0)
    got = sorted((r.run_at.month, r.rows_new, r.rows_late, r.rows_missed) for r in log.collect())
    assert got == [(4, 1, 0, 0), (5, 1, 0, 1)]


def test_parked_documents_are_settled_once(spark, sf0001):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="parking-test-"))
    parking.catch_up(wh, Feeds(spark, sf0001))
    assert all(wh.current("etl", f"settled_{name}") is not None for name in parking.DOCUMENTS)


def test_tables_are_compared_as_multisets(spark):
    once, twice = (spark.createDataFrame([(1, None)] * n + [(2, "b")], "k int, v string") for n in (1, 2))
    assert pipeline._same_rows(twice, twice) and not pipeline._same_rows(once, twice) and not pipeline._same_rows(twice, once)


def test_whole_order_lines_are_shuffled_once(spark, capsys):
    line = lambda order, n, sku, day: ("sage", order, n, sku, None, None, None, None, datetime(2024, 1, day), NOW)
    lines = spark.createDataFrame([line("1", 7, "old", 1), line("1", 7, "new", 2), line("1", 3000, "far", 1), line("2", 1, "lost", 1),
                                   line(None, 1, "none", 1)], FEED_SCHEMAS["order_lines"])
    orders = spark.createDataFrame([("sage", "1"), ("sap", "2")], "source_system string, order_number string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to send around
    try:
        kept = silver.silver_order_lines(lines, orders)
        kept.explain("formatted")
        shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
        assert len([columns for columns in shuffled if re.search("product_sku|max#", columns)]) == 1
        assert sorted((r.line_number, r.source_line_number, r.product_sku) for r in kept.collect()) == [(1, 7, "new"), (2, 3000, "far")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_landed_rows_are_stored_as_they_came(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="landing-test-"))
    site = lambda code: (code, None, None, None, "Oslo", None, None, None, None, NOW)
    for codes in (["A"], ["A", None], ["A", None, "B"]):
        feed = spark.createDataFrame([site(c) for c in codes], FEED_SCHEMAS["sites"])
        assert sorted(map(str, (r[0] for r in pipeline._landed(wh, lambda _: feed, "sites").collect()))) == sorted(map(str, codes))
    assert wh.read("landing", "sites").columns == feed.columns
