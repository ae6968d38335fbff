"""Allocation, revenue, tax, look-back loads and mapping against plain versions."""

import os
from collections import Counter, defaultdict
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ledgerhouse.plans import catalog, mapping
from ledgerhouse.plans.gold import readable_rates
from ledgerhouse.plans.star import Star


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip("no odd-row tables next to the scale folders")
    return path


def test_stock_serves_the_oldest_orders_first(spark, root):
    s, plain = Star(spark, root), lambda t: t.strip(" ").upper()
    best = {}
    for r in s.feeds("stock_readings").collect():
        if r.product_sku is not None and r.warehouse_code is not None:
            key = plain(r.product_sku), plain(r.warehouse_code)
            best[key] = max(best.get(key, (datetime.min, datetime.min, "", 0)),
                            (r.last_updated, r.updated_at, r.inventory_id, r.quantity_available or 0))
    stock = defaultdict(Decimal)
    for (sku, _), r in best.items():
        stock[sku] += r[3]
    sent = defaultdict(Decimal)
    for r in s.silver_shipments.collect():
        sent[r.source_system, r.order_natural_key, r.line_number] += r.quantity_shipped or 0
    dates = {(r.source_system, r.order_number): r.order_date for r in s.silver_orders.collect()}
    waiting = []
    for r in s.silver_order_lines.collect():
        if r.quantity is not None and r.product_sku is not None and plain(r.product_sku):
            still = r.quantity - sent[r.source_system, r.order_id, r.source_line_number]
            if still > 0:
                day = dates[r.source_system, r.order_id]
                waiting.append((day or date.max, r.source_system, r.order_id, r.line_number, plain(r.product_sku), still))
    want = []
    for _, source, order, line, sku, still in sorted(waiting):
        given = max(Decimal(0), min(still, stock[sku]))
        stock[sku] -= still
        want.append((source, order, line, sku, still, given))
    got = catalog.stock_allocation(spark, root)
    assert sorted(map(tuple, got.collect())) == sorted(want) and want


def test_revenue_uses_the_rate_known_on_the_order_date(spark, root):
    s = Star(spark, root)
    rates = defaultdict(list)
    for r in readable_rates(s.feeds("sap_orders")).collect():
        if r.RateDate:
            rates[r.CurrencyCode].append((r.AUDAT, r.MODIFIED_TS, r.ExchangeRate))
    want = defaultdict(lambda: [0, 0, Decimal(0)])
    for r in s.silver_orders.collect():
        if r.order_date:
            code = (r.currency_code or "USD").upper()
            known = [x for x in rates[code] if x[0].date() <= r.order_date]
            rate = Decimal(1) if code == "USD" else max(known)[2] if known else None
            row = want[r.order_date.replace(day=1), r.source_system]
            row[0] += 1
            if rate is None or r.total_amount is None:
                row[1] += 1
            else:
                row[2] += (r.total_amount * rate).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    got = catalog.revenue_in_usd(spark, root).collect()
    assert {(r.order_month, r.source_system): [r.order_count, r.unconverted_count, r.amount_usd] for r in got} == dict(want)


def test_tax_of_orders(spark, root):
    s, got = Star(spark, root), catalog.order_tax_reconciliation(spark, root)
    rows = {r.order_number: r for r in got.collect()}
    assert len(rows) == got.count() == s.silver_orders.count()
    assert sum(r.line_tax for r in rows.values()) == s.silver_order_lines.agg(F.sum("tax_amount")).first()[0]
    billed = defaultdict(list)
    for r in s.silver_invoices.collect():
        billed[r.source_system, r.order_natural_key].append(r.tax_amount or 0)
    for r in rows.values():
        tax = billed.get((r.source_system, r.order_number), [])
        assert (r.invoice_count, r.invoiced_tax, r.difference) == (len(tax), sum(tax), r.line_tax - sum(tax))
        assert r.status == ("not_invoiced" if not tax else "equal" if r.difference == 0 else "different")


def test_lookback_runs_load_every_row_once(spark, root, monkeypatch):
    kept = []
    monkeypatch.setattr(catalog, "Warehouse", lambda *a, make=catalog.Warehouse: kept.append(make(*a)) or kept[-1])
    got = catalog.lookback_load(spark, root).collect()
    for spec in catalog.registry.BRONZE_FEEDS:
        runs = sorted((r for r in got if r.source_table == spec.name), key=lambda r: r.run_at)
        rows = catalog._star(spark, root).feeds(spec.name).distinct().collect()
        assert sum(r.rows_new + r.rows_late + r.rows_missed for r in runs) == len(rows)
        for before, r in zip([None, *runs], runs):
            start = before.run_at if before else datetime.min
            seen = [x for x in rows if start <= x.landed_at < r.run_at]
            cursor = max((x[spec.cursor] for x in rows if x.landed_at < start), default=None)
            behind = [(cursor - x[spec.cursor]).total_seconds() for x in seen] if cursor else [-1] * len(seen)
            assert r.cursor_before == cursor
            assert r.rows_new == sum(b < 0 for b in behind) and r.rows_missed == sum(b >= 30 * 86400 for b in behind)
        # the same job again finds nothing due
        again = catalog.lookback.catch_up(kept[0], catalog._star(spark, root).feeds(spec.name), spec.name, spec.cursor)
        assert again.count() == len(runs)
        assert kept[0].read("bronze", f"lookback_{spec.name}").count() == sum(r.rows_new + r.rows_late for r in runs)


def test_a_new_entry_maps_a_new_source(spark, sf0001):
    feeds, config = Star(spark, sf0001).feeds, mapping.read_mapping()
    before = mapping.map_sources(feeds, config)
    assert before.count() == sum(feeds(e["feed"]).count() for e in config["tables"])
    entry = {"source_system": "wms", "source_table": "sites", "feed": "sites", "columns": {"warehouse_code": "location_key"}}
    after = mapping.map_sources(feeds, config | {"tables": [*config["tables"], entry]})
    added = Counter(map(tuple, after.collect())) - Counter(map(tuple, before.collect()))
    assert sum(added.values()) == feeds("sites").count() and {r[0] for r in added} == {"wms"}
    with pytest.raises(ValueError, match="no column plant"):
        mapping.map_sources(feeds, config | {"tables": [entry | {"columns": {"plant": "location_key"}}]})


def test_all_screens_are_exported(spark, sf0001):
    rows = catalog.screen_export_all(spark, sf0001)
    view = catalog.invoices_list(spark, sf0001).selectExpr(
        "array(InvoiceNumber, CustomerName, cast(InvoiceDate AS string), cast(Amount AS string)) AS cells")
    got = rows.filter("screen_id = 'invoices'").select("cells")
    assert got.exceptAll(view).count() == 0 and got.count() == view.count()
    assert rows.select("screen_id").distinct().count() == 5
