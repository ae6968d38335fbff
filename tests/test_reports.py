"""Reports without an exact SQL statement, checked against exact computations."""

from pyspark.sql import functions as F

from ledgerhouse.plans import catalog


def test_approx_distinct_customers_within_tolerance(spark, sf001):
    got = {(r.source_system, r.order_month): r for r in catalog.approx_distinct_customers(spark, sf001).collect()}
    sage = spark.read.parquet(f"{sf001}/sage_orders.parquet").select(
        F.lit("sage").alias("s"), F.col("CustomerID").alias("c"), F.col("OrderDate").alias("d"),
        F.col("OrderID").alias("o"))
    sap = spark.read.parquet(f"{sf001}/sap_orders.parquet").select(
        F.lit("sap").alias("s"), F.col("KUNNR").alias("c"), F.col("AUDAT").alias("d"), F.col("VBELN").alias("o"))
    exact = (sage.unionByName(sap).filter(F.col("c").isNotNull() & F.col("d").isNotNull())
             .groupBy("s", F.trunc(F.to_date("d"), "month").alias("m"))
             .agg(F.countDistinct("c").alias("c"), F.countDistinct("o").alias("o")).collect())
    assert len(exact) == len(got)
    for r in exact:
        g = got[(r.s, r.m)]
        assert abs(g.customers - r.c) <= max(1, 0.05 * r.c)
        assert g.orders == r.o


def test_partner_clusters_are_closed_under_shared_contacts(spark, sf001):
    out = catalog.partner_clusters(spark, sf001)
    clusters = {(r.source_system, r.partner_id): (r.cluster_id, r.cluster_size) for r in out.collect()}
    feed = spark.read.parquet(f"{sf001}/partner_feed.parquet")
    partners = {(r.source_system, r.partner_id) for r in feed.select("source_system", "partner_id").collect()}
    assert set(clusters) == partners
    # any two partners sharing a normalised email or phone sit in one cluster
    rows = feed.select("source_system", "partner_id", F.lower(F.trim("email")).alias("e"),
                       F.trim("phone").alias("p")).collect()
    by_value = {}
    for r in rows:
        for kind, v in (("e", r.e), ("p", r.p)):
            if v:
                by_value.setdefault((kind, v), set()).add((r.source_system, r.partner_id))
    for members in by_value.values():
        assert len({clusters[m][0] for m in members}) == 1
    # the id is the smallest member and the size is the member count
    sizes = {}
    for key, (cid, _) in clusters.items():
        sizes.setdefault(cid, []).append(f"{key[0]}:{key[1]}")
    for cid, members in sizes.items():
        assert cid == min(members)
        assert all(clusters[tuple(m.split(":", 1))][1] == len(members) for m in members)
