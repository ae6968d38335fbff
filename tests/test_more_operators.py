"""More operator checks: sources and sinks, lookups, laws and brute-force comparisons."""

import csv
import os
import tempfile
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerhouse.functions.dates import FIRST_VALID_FROM, OPEN_END
from ledgerhouse.functions.text import normalized_name
from ledgerhouse.operators import cdc, entities
from ledgerhouse.operators.access import visible_to
from ledgerhouse.operators.dedup import dedup_latest, first_by_priority
from ledgerhouse.operators.keys import assign_keys
from ledgerhouse.operators.lookup import point_in_time_lookup
from ledgerhouse.operators.retention import purge
from ledgerhouse.sources.feeds import SourceSpec, read_source
from ledgerhouse.sources.sinks import export_screen, write_layer


def t(h, d=1):
    return datetime(2024, 1, d, h)


def test_read_source_csv_and_json(spark):
    folder = tempfile.mkdtemp(prefix="src-")
    with open(os.path.join(folder, "sites.csv"), "w", newline="") as f:
        w = csv.writer(f)
        w.writerow(["warehouse_code", "warehouse_name", "location_type", "address", "city",
                    "state_province", "postal_code", "country", "region", "modified_at"])
        w.writerow(["WH001", "North", "DC", "1 Road", "Oslo", None, "0150", "NO", "EU", "2024-01-01 00:00:00"])
    df = read_source(spark, SourceSpec("sites", "csv", os.path.join(folder, "sites.csv"),
                                       (("header", "true"),)))
    r = df.first()
    assert r.warehouse_code == "WH001" and r.modified_at == datetime(2024, 1, 1)
    spark.createDataFrame([("r1", "j", t(1), "Success", 5, None, "L")],
                          "job_id string, job_name string, event_time timestamp_ntz, status string, "
                          "rows_processed int, error_message string, load_id string"
                          ).write.json(os.path.join(folder, "runs"))
    runs_df = read_source(spark, SourceSpec("job_runs", "json", os.path.join(folder, "runs")))
    assert runs_df.schema["event_id"].dataType.simpleString() == "bigint"  # declared, not inferred
    assert runs_df.first().rows_processed == 5


def test_write_layer_appends(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="sink-"), "t")
    spark.createDataFrame([(1, "a"), (2, "b")], "m int, v string").write.partitionBy("m").parquet(path)
    write_layer(spark.createDataFrame([(2, "c")], "m int, v string"), path, ["m"])
    got = sorted((r.m, r.v) for r in spark.read.parquet(path).collect())
    assert got == [(1, "a"), (2, "b"), (2, "c")]  # appended, nothing rewritten


def test_export_screen_uses_labels(spark):
    view = spark.createDataFrame([("O1", "Acme", date(2024, 1, 2), Decimal("5.0000"), "x")],
                                 "OrderNumber string, CustomerName string, OrderDate date, "
                                 "TotalAmount decimal(18,4), Other string")
    path = os.path.join(tempfile.mkdtemp(prefix="screen-"), "out")
    fields = [("OrderNumber", "Order #"), ("CustomerName", "Customer"), ("OrderDate", "Order Date"),
              ("TotalAmount", "Total")]
    rows = export_screen(view, fields, path)
    assert rows.columns == ["OrderNumber", "CustomerName", "OrderDate", "TotalAmount"]
    written = spark.read.option("header", "true").csv(path)
    assert written.columns == ["Order #", "Customer", "Order Date", "Total"]
    assert written.first()["Customer"] == "Acme"


def test_point_in_time_lookup_picks_the_valid_version(spark):
    dim = spark.createDataFrame(
        [(1, "C1", 1, FIRST_VALID_FROM, t(0, 10)), (2, "C1", 2, t(0, 10), OPEN_END)],
        "CustomerKey long, NaturalKey string, VersionNumber int, ValidFrom timestamp_ntz, "
        "ValidTo timestamp_ntz")
    orders = spark.createDataFrame([("o1", "C1", date(2024, 1, 5)), ("o2", "C1", date(2024, 1, 10)),
                                    ("o3", None, date(2024, 1, 5)), ("o4", "C9", date(2024, 1, 5))],
                                   "order_number string, customer string, order_date date")
    got = {r.order_number: r.VersionNumber for r in point_in_time_lookup(
        orders, dim, "customer", F.col("order_date").cast("timestamp_ntz")).collect()}
    assert got == {"o1": 1, "o2": 2, "o3": None, "o4": None}


def test_batches_lose_no_row(spark):
    rows = [(f"k{i}", t(i // 3)) for i in range(40)]  # three rows per cursor value
    df = spark.createDataFrame(rows, "k string, c timestamp_ntz")
    seen, cursor = [], None
    for _ in range(20):
        batch = cdc.take_batch(df, "c", "k", 5, cursor).collect()
        if not batch:
            break
        seen += [r.k for r in batch]
        cursor = max(r.c for r in batch)
    assert sorted(seen) == sorted(k for k, _ in rows)


def test_resolve_entities_ignores_case_and_spaces(spark):
    df = spark.createDataFrame([("sap", "0001", "  ACME   Corp "), ("sage", "CUST2", "acme corp"),
                                ("sage", "CUST1", "Acme Corp"), ("sap", "0002", "Other")],
                               "source_system string, partner_id string, partner_name string")
    out = entities.resolve_entities(df, ["source_system", "partner_id"],
                                    normalized_name(F.col("partner_name")),
                                    first_by_priority({"sage": 0, "sap": 1}, "source_system"))
    got = {(r.source_system, r.partner_id): (r.survivor_source_system, r.survivor_partner_id)
           for r in out.collect()}
    assert got[("sap", "0001")] == ("sage", "CUST1") and got[("sage", "CUST2")] == ("sage", "CUST1")
    assert got[("sap", "0002")] == ("sap", "0002")


def test_role_filter(spark):
    df = spark.createDataFrame([("order_to_cash",), ("procurement",), ("inventory",), ("order_to_cash",)],
                               "workflow string")
    assert visible_to(df, "admin").count() == 4
    assert visible_to(df, "sales").count() == 2
    assert visible_to(df, "readonly").count() == 0
    assert visible_to(df, "Sales").count() == 0  # role names match exactly
    assert visible_to(df, "nobody").count() == 0


def test_dedup_latest_window(spark):
    as_of = t(12, 31)
    df = spark.createDataFrame(
        [("1", as_of - timedelta(days=31), "old"), ("1", as_of - timedelta(days=3), "new"),
         ("2", as_of - timedelta(days=40), "gone"), ("3", as_of + timedelta(hours=1), "future"),
         (None, as_of, "nokey")], "OrderID string, LastModified timestamp_ntz, Status string")
    got = {r.OrderID: r.Status for r in dedup_latest(df, "OrderID", "LastModified", as_of, 30).collect()}
    assert got == {"1": "new"}


def test_purge_keeps_nulls_and_boundary(spark):
    as_of = t(0, 31)
    df = spark.createDataFrame([(1, as_of - timedelta(days=30)), (2, as_of - timedelta(days=30, seconds=1)),
                                (3, None)], "id int, ts timestamp_ntz")
    assert sorted(r.id for r in purge(df, "ts", as_of, 30).collect()) == [1, 3]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=50), min_size=1, max_size=60),
       st.integers(min_value=1, max_value=7))
def test_keys_are_unique_for_any_input(spark, values, buckets):
    df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v int, i int")
    keys = [r.k for r in assign_keys(df, ["v", "i"], "k", 100, buckets).collect()]
    assert len(set(keys)) == len(values) and min(keys) >= 100


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=30), min_size=0, max_size=40),
       st.integers(min_value=0, max_value=30), st.integers(min_value=0, max_value=30))
def test_extract_ranges_compose(spark, hours, a, b):
    lo, hi = sorted((a, b))
    rows = [(i, datetime(2024, 1, 1) + timedelta(hours=h)) for i, h in enumerate(hours)]
    df = spark.createDataFrame(rows, "i int, c timestamp_ntz")
    base = datetime(2024, 1, 1)
    mid = base + timedelta(hours=(lo + hi) // 2)
    left = cdc.extract_changes(df, "c", base + timedelta(hours=lo), mid)
    right = cdc.extract_changes(df, "c", mid, base + timedelta(hours=hi))
    whole = cdc.extract_changes(df, "c", base + timedelta(hours=lo), base + timedelta(hours=hi))
    assert sorted(r.i for r in left.union(right).collect()) == sorted(r.i for r in whole.collect())
