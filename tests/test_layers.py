"""Silver, gold and view rules on small hand-made rows."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerhouse.functions.dates import FIRST_VALID_FROM, OPEN_END
from ledgerhouse.operators import entities
from ledgerhouse.plans import gold, silver
from ledgerhouse.sources.schemas import FEED_SCHEMAS


def test_calendar_weeks_and_fiscal_year(spark):
    cal = {r.FullDate: r for r in gold.dim_date(spark, 2021, 2028).collect()}
    assert cal[date(2021, 1, 1)].WeekOfYear == 1
    assert cal[date(2021, 1, 3)].WeekOfYear == 2
    assert cal[date(2028, 12, 31)].WeekOfYear == 54
    assert (cal[date(2024, 6, 30)].FiscalYear, cal[date(2024, 6, 30)].FiscalQuarter) == (2024, 4)
    assert (cal[date(2024, 7, 1)].FiscalYear, cal[date(2024, 7, 1)].FiscalQuarter) == (2025, 1)
    d = cal[date(2024, 1, 7)]
    assert (d.DayOfWeek, d.DayName, d.MonthName, d.DateKey) == (1, "Sunday", "January", 20240107)
    assert len(cal) == 2922


def test_invoice_balance(spark):
    inv = spark.createDataFrame(
        [("sage", Decimal(100), Decimal(100)), ("sage", Decimal(100), Decimal(99)),
         ("sage", Decimal(100), None), ("sap", Decimal(100), None)],
        "source_system string, invoice_amount decimal(18,4), paid_amount decimal(18,4)")
    got = [(r.payment_status, r.outstanding_amount) for r in silver.with_balance(inv).collect()]
    assert got == [("Paid", Decimal("0.0000")), ("Outstanding", Decimal("1.0000")),
                   ("Outstanding", Decimal("100.0000")), (None, None)]


def _partner(spark, rows):
    cols = FEED_SCHEMAS["partner_feed"].fieldNames()
    base = {c: None for c in cols}
    out = []
    for r in rows:
        d = dict(base, source_system="sage", partner_role="customer", partner_type="B2B",
                 country="US", is_deleted=False, landed_at=datetime(2024, 1, 1))
        d.update(r)
        out.append(tuple(d[c] for c in cols))
    return spark.createDataFrame(out, FEED_SCHEMAS["partner_feed"])


def test_customer_versions_track_address_not_segment(spark):
    p = _partner(spark, [
        dict(partner_id="C1", partner_name="A", segment="S1", city=None, modified_at=datetime(2024, 1, 1)),
        dict(partner_id="C1", partner_name="A", segment="S2", city=None, modified_at=datetime(2024, 2, 1)),
        dict(partner_id="C1", partner_name="A", segment="S2", city="Oslo", modified_at=datetime(2024, 3, 1)),
    ])
    v = sorted(silver.silver_customers(p).collect(), key=lambda r: r.version_number)
    assert [r.version_number for r in v] == [1, 2]
    assert v[0].segment == "S1" and v[0].valid_from == FIRST_VALID_FROM
    assert v[0].valid_to == datetime(2024, 3, 1) == v[1].valid_from
    assert v[1].is_current and v[1].valid_to == OPEN_END
    d = gold.dim_customer(silver.silver_customers(p)).filter("CustomerKey > 0").collect()
    assert sorted(r.VersionNumber for r in d) == [1, 2]
    unknown = gold.dim_customer(silver.silver_customers(p)).filter("CustomerKey = -1").first()
    assert unknown.IsCurrent and unknown.CustomerName == "Unknown"


def test_sage_wins_on_equal_numbers(spark):
    sage = spark.createDataFrame(
        [("7", "CUST1", datetime(2024, 1, 1), Decimal(1), "Draft", None, "WH001",
          datetime(2024, 1, 1), False, datetime(2024, 1, 1))], FEED_SCHEMAS["sage_orders"])
    sap = spark.createDataFrame(
        [("7", "K1", datetime(2024, 1, 1), Decimal(2), "1.0", "EUR", None, "A",
          datetime(2024, 6, 1), None, datetime(2024, 6, 1)),
         ("8", None, datetime(2024, 1, 1), Decimal(3), "1.0", "EUR", None, "A",
          datetime(2024, 6, 1), None, datetime(2024, 6, 1))], FEED_SCHEMAS["sap_orders"])
    got = {r.order_number: r for r in silver.silver_orders(sage, sap).collect()}
    assert got["7"].source_system == "sage" and got["7"].currency_code is None
    assert got["8"].data_quality_score == Decimal("50.00")


def test_currency_name_never_overwritten(spark):
    rates = spark.createDataFrame([("USD", Decimal("1.1"), date(2024, 1, 1)),
                                   ("EUR", Decimal("0.9"), date(2024, 1, 1))],
                                  "CurrencyCode string, ExchangeRate decimal(18,8), RateDate date")
    got = {r.CurrencyCode: r for r in gold.dim_currency(rates).collect()}
    assert got["USD"].CurrencyName == "US Dollar" and got["USD"].ExchangeRate == Decimal("1.1")
    assert got["EUR"].CurrencyName == "Euro" and got["EUR"].CurrencyKey != got["USD"].CurrencyKey


def test_unknown_currency_is_seeded_once_and_takes_no_rate(spark):
    rates = spark.createDataFrame([("UNKNOWN", Decimal("2"), date(2024, 1, 1))],
                                  "CurrencyCode string, ExchangeRate decimal(18,8), RateDate date")
    first = gold.dim_currency(rates)
    again = {r.CurrencyCode: r for r in gold.dim_currency(rates, first).collect()}
    assert again["Unknown"].CurrencyKey == -1 and again["Unknown"].ExchangeRate is None and again["Unknown"].RateDate is None
    assert len(again) == 3 and again["UNKNOWN"].CurrencyKey > 1


def test_rate_parsing(spark):
    from ledgerhouse.functions.text import parse_rate
    df = spark.createDataFrame([("1,0845",), ("1.5",), ("",), ("abc",), (None,)], "r string")
    assert [r[0] for r in df.select(parse_rate(F.col("r"))).collect()] == [
        Decimal("1.08450000"), Decimal("1.50000000"), None, None, None]


def test_connected_components_match_union_find(spark):
    import random
    rnd = random.Random(3)
    nodes = [f"n{i:03d}" for i in range(120)]
    contacts = [(rnd.choice(nodes), f"v{rnd.randint(0, 60)}") for _ in range(150)]
    # expected components from a plain union-find
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_value = {}
    for n, v in contacts:
        by_value.setdefault(v, []).append(n)
    for members in by_value.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {}
    for n in nodes:
        comp.setdefault(find(n), []).append(n)
    want = {n: min(members) for members in comp.values() for n in members}
    c = spark.createDataFrame(contacts, "node string, value string")
    labels = entities.connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                                           entities.star_edges(c, "node", "value"))
    assert {r.node: r.label for r in labels.collect()} == want


def test_long_chains_are_one_component(spark):
    edges = spark.range(302).selectExpr("id * 7 % 303 AS src", "(id + 1) * 7 % 303 AS dst")
    nodes = spark.range(304).withColumnRenamed("id", "node")
    labels = {r.node: r.label for r in entities.connected_components(nodes, edges).collect()}
    assert labels == {n: 0 if n < 303 else 303 for n in range(304)}
