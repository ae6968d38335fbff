"""Edge cases of the generic operators on small hand-made rows."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerhouse.functions.dates import OPEN_END, FIRST_VALID_FROM, ts_ntz
from ledgerhouse.operators import cdc, deadletters, validate
from ledgerhouse.operators.dedup import latest_per_key, merge_sources
from ledgerhouse.operators.keys import assign_keys
from ledgerhouse.operators.replay import replay
from ledgerhouse.operators.scd import scd2_merge, type1_upsert, version_history
from ledgerhouse.operators.staging import stage
from ledgerhouse.sources import registry
from ledgerhouse.sources.schemas import FEED_SCHEMAS

T0 = datetime(2024, 1, 1, 10, 0)


def ts(h, m=0, d=1):
    return datetime(2024, 1, d, h, m)


def test_extract_bounds(spark):
    df = spark.createDataFrame([(1, ts(9)), (2, ts(10)), (3, ts(11)), (4, None)],
                               "id int, c timestamp_ntz")
    got = {r.id for r in cdc.extract_changes(df, "c", T0).collect()}
    assert got == {3}  # a row exactly at the cursor is excluded; a null cursor never matches
    assert {r.id for r in cdc.extract_changes(df, "c", None).collect()} == {1, 2, 3}
    a = cdc.extract_changes(df, "c", ts(8), ts(10)).union(cdc.extract_changes(df, "c", ts(10), ts(12)))
    assert sorted(r.id for r in a.collect()) == sorted(
        r.id for r in cdc.extract_changes(df, "c", ts(8), ts(12)).collect())


def test_take_batch_keeps_ties(spark):
    rows = [(str(i), ts(1 + i // 2)) for i in range(6)]  # cursors 1,1,2,2,3,3
    df = spark.createDataFrame(rows, "k string, c timestamp_ntz")
    got = cdc.take_batch(df, "c", "k", 3).collect()
    assert len(got) == 4  # the 3rd row ties with the 4th
    assert len(cdc.take_batch(df, "c", "k", 100).collect()) == 6


def test_advance_watermarks_never_decreases(spark):
    marks = spark.createDataFrame(
        [("sage", "sales_orders", "LastModified", ts(12), ts(0)),
         ("sap", "sales_orders", "MODIFIED_TS", ts(5), ts(0))],
        "source_system string, source_table string, watermark_column string, "
        "last_watermark_value timestamp_ntz, updated_at timestamp_ntz")
    batch = spark.createDataFrame(
        [("sage", "sales_orders", "LastModified", ts(9)), ("sap", "sales_orders", "MODIFIED_TS", None),
         ("custom", "inventory", "updated_at", ts(7))],
        "source_system string, source_table string, watermark_column string, batch_max timestamp_ntz")
    got = {(r.source_system, r.source_table): r for r in
           cdc.advance_watermarks(marks, batch, ts(20)).collect()}
    assert got[("sage", "sales_orders")].last_watermark_value == ts(12)
    assert got[("sap", "sales_orders")].last_watermark_value == ts(5)   # empty batch keeps it
    assert got[("custom", "inventory")].last_watermark_value == ts(7)
    assert got[("sage", "sales_orders")].updated_at == ts(20)


def test_late_rows_against_brute_force(spark):
    import random
    rnd = random.Random(7)
    rows = [(i, ts(rnd.randint(0, 23), rnd.randint(0, 59), rnd.randint(1, 3)),
             ts(rnd.randint(0, 23), rnd.randint(0, 59), rnd.randint(1, 3))) for i in range(200)]
    rows.append((999, None, ts(5)))
    df = spark.createDataFrame(rows, "id int, c timestamp_ntz, landed_at timestamp_ntz")
    got = {r.id for r in cdc.late_rows(df, "c").filter("is_late").collect()}
    want = {i for i, c, l in rows if c is not None
            and any(l2 < l and c2 is not None and c2 > c for _, c2, l2 in rows)}
    assert got == want


def _sage_rows(spark):
    schema = FEED_SCHEMAS["sage_orders"]
    rows = [("1", "CUST1", ts(1), Decimal("10.0000"), "Draft", None, "WH001", ts(2), False, ts(3)),
            ("1", "CUST1", ts(1), Decimal("12.5000"), "Submitted", None, "WH001", ts(4), False, ts(5)),
            ("2", None, ts(1), Decimal("1.0000"), "Draft", None, None, ts(2), False, ts(3)),
            (None, "CUST9", ts(1), Decimal("3.0000"), "Draft", None, None, ts(2), False, ts(3))]
    return spark.createDataFrame(rows, schema)


def test_stage_rerun_adds_nothing(spark):
    feed = _sage_rows(spark)
    first = stage(feed, registry.SAGE_ORDERS, "L1", 1, ts(6)).cache()
    assert first.count() == 4
    assert first.select("stage_id").distinct().count() == 4
    again = stage(feed, registry.SAGE_ORDERS, "L1", 1, ts(6), None, first)
    assert again.count() == 0  # null keys included, matched null-safely
    later = stage(feed, registry.SAGE_ORDERS, "L2", 2, ts(6), ts(2), first)
    assert later.count() == 1
    assert later.first().stage_id > first.agg(F.max("stage_id")).first()[0]


def test_inventory_natural_key_is_null_when_a_part_is(spark):
    schema = FEED_SCHEMAS["stock_readings"]
    rows = [("INV1", "SKU1", None, None, None, None, None, ts(1), ts(1), ts(1)),
            ("INV2", "SKU1", "WH001", None, None, None, None, ts(1), ts(1), ts(1))]
    got = {r.inventory_id: r.natural_key for r in
           stage(spark.createDataFrame(rows, schema), registry.CUSTOM_INVENTORY, "L", 1).collect()}
    assert got == {"INV1": None, "INV2": "SKU1_WH001"}


def test_payload_round_trip(spark):
    feed = _sage_rows(spark)
    bronze = stage(feed, registry.SAGE_ORDERS, "L1", 1)
    back = replay(bronze, FEED_SCHEMAS["sage_orders"], keep=())
    assert back.exceptAll(feed).isEmpty() and feed.exceptAll(back).isEmpty()


def test_newest_and_priority(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), ("b", 2, "z"), ("a", 3, "y")],
                               "k string, c int, v string")
    got = {r.k: r.v for r in latest_per_key(df, ["k"], ["c"]).collect()}
    assert got == {"a": "y", "b": "z"}
    sage = spark.createDataFrame([("1", "sage")], "k string, s string")
    sap = spark.createDataFrame([("1", "sap"), ("2", "sap")], "k string, s string")
    got = {r.k: r.s for r in merge_sources([sage, sap], "k").collect()}
    assert got == {"1": "sage", "2": "sap"}


def test_version_history_three_values_and_delete(spark):
    rows = [("k", ts(1), "A", False), ("k", ts(2), "A", False), ("k", ts(3), "B", False),
            ("k", ts(4), "C", False), ("k", ts(5), "C", True),
            ("j", ts(1), None, False), ("j", ts(2), "X", False)]
    df = spark.createDataFrame(rows, "key string, t timestamp_ntz, v string, d boolean")
    got = sorted(version_history(df, ["key"], ["t"], ["v"], "t", "d").select(
        "key", "version_number", "v", "valid_from", "valid_to", "is_current").collect())
    k = [r for r in got if r.key == "k"]
    assert [r.v for r in k] == ["A", "B", "C"]
    assert [r.version_number for r in k] == [1, 2, 3]
    assert k[0].valid_from == FIRST_VALID_FROM and k[0].valid_to == ts(3)
    assert k[1].valid_from == ts(3) and k[1].valid_to == ts(4)
    assert k[2].valid_to == ts(5) and not k[2].is_current  # the deletion closed it
    j = [r for r in got if r.key == "j"]
    assert [r.v for r in j] == [None, "X"]  # a change from null opens a version
    assert j[1].is_current and j[1].valid_to == OPEN_END


def test_scd2_merge_snapshot(spark):
    dim = spark.createDataFrame(
        [(1, "a", "x", "s1", 1, True, FIRST_VALID_FROM, OPEN_END),
         (2, "b", "y", "s1", 1, True, FIRST_VALID_FROM, OPEN_END)],
        "K long, NK string, Addr string, Seg string, VersionNumber int, IsCurrent boolean, "
        "ValidFrom timestamp_ntz, ValidTo timestamp_ntz")
    src = spark.createDataFrame([("a", "x", "s2"), ("b", "z", "s1"), ("c", "w", "s1")],
                                "NK string, Addr string, Seg string")
    out = scd2_merge(dim, src, "NK", ["Addr"], ts(12), "K", carry=["Seg"]).collect()
    by = sorted((r.NK, r.VersionNumber, r.IsCurrent, r.Addr) for r in out)
    assert by == [("a", 1, True, "x"), ("b", 1, False, "y"), ("b", 2, True, "z"), ("c", 1, True, "w")]
    a = [r for r in out if r.NK == "a"][0]
    assert a.Seg == "s1"  # untracked change ignored
    closed = [r for r in out if r.NK == "b" and r.VersionNumber == 1][0]
    opened = [r for r in out if r.NK == "b" and r.VersionNumber == 2][0]
    assert closed.ValidTo == opened.ValidFrom == ts(12)
    assert len({r.K for r in out}) == 4 and min(r.K for r in out if r.NK in "bc" and r.K > 2) > 2


def test_type1_keeps_name(spark):
    t = spark.createDataFrame([("USD", "US Dollar", Decimal("1.0"))], "code string, name string, rate decimal(18,8)")
    s = spark.createDataFrame([("USD", "Dollar", Decimal("1.1")), ("EUR", "Euro", Decimal("0.9"))],
                              "code string, name string, rate decimal(18,8)")
    got = {r.code: (r.name, r.rate) for r in type1_upsert(t, s, "code", ["rate"], ["name"]).collect()}
    assert got["USD"] == ("US Dollar", Decimal("1.1")) and got["EUR"][0] == "Euro"


def test_keys_unique_and_stable(spark):
    df = spark.range(0, 5000).select(F.col("id").cast("string").alias("k"))
    a = assign_keys(df, ["k"], "key", 10)
    b = assign_keys(df.repartition(13), ["k"], "key", 10)
    assert a.select("key").distinct().count() == 5000
    assert a.agg(F.min("key")).first()[0] >= 10
    assert a.exceptAll(b).isEmpty()  # independent of the input partitioning
    d = assign_keys(df, ["k"], "key", 1, dense=True)
    assert sorted(r.key for r in d.collect()) == list(range(1, 5001))


def test_rules_null_passes(spark):
    df = spark.createDataFrame([(None,), (-1,), (5,)], "q int")
    got = [r.failed_rules for r in validate.validate(df, {"nonneg": F.col("q") >= 0}).orderBy("q").collect()]
    assert got == [[], ["nonneg"], []]


def test_orphans_null_child_passes(spark):
    child = spark.createDataFrame([("a",), (None,), ("z",), ("z",)], "p string")
    parent = spark.createDataFrame([("a",)], "p string")
    assert [r.p for r in validate.orphans(child, parent, ["p"], ["p"]).collect()] == ["z", "z"]


def test_transitions(spark):
    rows = [("o1", ts(1), "Draft"), ("o1", ts(2), "Draft"), ("o1", ts(3), "Submitted"),
            ("o1", ts(4), "Shipped"), ("o1", ts(5), "shipped"), ("o2", ts(1), "Active")]
    df = spark.createDataFrame(rows, "id string, t timestamp_ntz, s string")
    states = ["Draft", "Submitted", "Confirmed", "Shipped"]
    edges = {"Draft": ["Submitted"], "Submitted": ["Confirmed"], "Confirmed": ["Shipped"]}
    got = sorted((r.changed_at, r.issue) for r in validate.check_transitions(
        df, ["id"], "t", "s", states, edges, "order_to_cash").collect())
    assert got == [(ts(4), "illegal_step"), (ts(5), "unknown_status")]


def test_dead_letter_retry(spark):
    dl = spark.createDataFrame(
        [(1, "err", 2, None, None), (2, None, 0, None, None), (3, "err", 5, None, None)],
        "dead_letter_id long, error_message string, retry_count int, last_retry_at timestamp_ntz, "
        "resolved_at timestamp_ntz")
    got = {r.dead_letter_id: r for r in deadletters.retry(dl, ts(9), 3).collect()}
    assert got[1].retry_count == 3 and got[1].resolved_at == ts(9) and got[1].last_retry_at == ts(9)
    assert got[2].retry_count == 0 and got[2].resolved_at is None
    assert got[3].retry_count == 5 and got[3].resolved_at == ts(9) and got[3].last_retry_at is None


def test_duplicate_current_keys(spark):
    df = spark.createDataFrame([("a", True), ("a", True), ("b", True), ("b", False)],
                               "k string, is_current boolean")
    assert [(r.k, r.current_rows) for r in validate.duplicate_keys(df, ["k"]).collect()] == [("a", 2)]


def test_ts_literal_keeps_microseconds(spark):
    v = spark.range(1).select(ts_ntz(OPEN_END).alias("t")).first().t
    assert v == OPEN_END


def test_conform_fills_and_casts(spark):
    from pyspark.sql import types as T
    from ledgerhouse.operators.conform import conform
    df = spark.createDataFrame([("1", "12.5", "x"), ("2", "bad", None)], "id string, amt string, s string")
    schema = T.StructType([T.StructField("key", T.IntegerType()), T.StructField("amount", T.DecimalType(18, 4)),
                           T.StructField("status", T.StringType()), T.StructField("score", T.IntegerType())])
    got = conform(df, {"key": "id", "amount": "amt", "status": "upper(s)"}, schema, {"score": 100}).collect()
    assert [tuple(r) for r in got] == [(1, Decimal("12.5000"), "X", 100), (2, None, None, 100)]


def test_select_loads_and_new_rows(spark):
    from ledgerhouse.operators.conform import new_rows, select_loads
    b = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (3, "d")], "load_seq long, k string")
    assert sorted(r.k for r in select_loads(b).collect()) == ["c", "d"]
    assert sorted(r.k for r in select_loads(b, 1).collect()) == ["b", "c", "d"]
    t = spark.createDataFrame([("a", True), ("b", False)], "k string, cur boolean")
    assert sorted(r.k for r in new_rows(b, t, ["k"], "cur").collect()) == ["b", "c", "d"]


def test_rank_within_equals_row_number(spark):
    import random
    from pyspark.sql import Window
    from ledgerhouse.operators.keys import rank_within
    rnd = random.Random(1)
    rows = []
    for o in range(30):
        lines = rnd.sample(range(0, 5000 if o == 0 else 60), 2000 if o == 0 else rnd.randint(1, 20))
        rows += [("s", f"o{o}", n) for n in lines]
    rows += [(None, "x", 5), (None, "x", 3), ("s", None, 7)]
    df = spark.createDataFrame(rows, "src string, oid string, ln int")
    got = rank_within(df, ["src", "oid"], "ln", "r", span=100)
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("src", "oid").orderBy("ln")).cast("int"))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
