"""Estimates within their tolerances, entity resolution against union-find, incremental merge."""

import datetime as dt

from pyspark.sql import functions as F

from conftest import duck, rows_of
from ordermill.operators import approx
from ordermill.operators import entity
from ordermill.operators.master import MASTER_CTE, build_master
from ordermill.plans import incremental, jobs
from ordermill.sources.tables import read_inputs, read_table


def test_distinct_customers_within_five_percent(spark, odd):
    exact = dict(duck(odd, approx.APPROX_DISTINCT_CUSTOMERS_BY_YEAR_SQL)[1])
    got = dict(rows_of(jobs.approx_distinct_customers_by_year(spark, odd)))
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert abs(got[year] - n) <= 0.05 * n


def test_profit_quantiles_within_rank_error(spark, odd):
    _, rows = duck(odd, "WITH " + MASTER_CTE
                   + "\nSELECT category, list(CAST(profit AS DOUBLE)) FROM master GROUP BY ALL")
    values = {c: sorted(v for v in vs if v is not None) for c, vs in rows}
    got = {r[0]: r[1:] for r in rows_of(jobs.approx_profit_quantiles_by_category(spark, odd))}
    assert set(got) == set(values)
    for cat, vs in values.items():
        n = len(vs)
        for q, v in zip((0.5, 0.9, 0.99), got[cat]):
            if n == 0:
                assert v is None
                continue
            below = sum(1 for x in vs if x < v)
            at_most = sum(1 for x in vs if x <= v)
            assert below < (q + 0.01) * n and at_most >= (q - 0.01) * n


def test_heavy_products(spark, odd):
    lines = read_table(spark, odd, "order_lines")
    total = lines.count()
    counts = dict(rows_of(lines.groupBy("product_id").count()))
    got = dict(rows_of(jobs.approx_heavy_products(spark, odd)))
    for pid, n in counts.items():
        share = n / total
        if pid is not None and share >= 0.01:
            assert abs(got[pid] - share) <= 0.1 * share
        if share < 0.009:
            assert pid not in got


def _union_find(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owners = {}
    for cid, email, phone in rows:
        parent.setdefault(cid, cid)
        toks = []
        if email is not None:
            e = email.strip().lower()
            if e.count("@") == 1 and all(e.split("@")):
                toks.append("e:" + e)
        if phone is not None:
            d = "".join(ch for ch in phone if ch in "0123456789")
            if len(d) >= 7:
                toks.append("p:" + d)
        for t in toks:
            if t in owners:
                union(cid, owners[t])
            else:
                owners[t] = cid
    groups = {}
    for cid in parent:
        groups.setdefault(find(cid), set()).add(cid)
    return {cid: (min(groups[find(cid)], key=lambda s: s.encode()), len(groups[find(cid)]))
            for cid in parent}


def test_entity_resolution_matches_union_find(spark, odd):
    customers = read_table(spark, odd, "customers")
    expected = _union_find(rows_of(customers.select("customer_id", "email", "phone")))
    got = {r[0]: (r[1], r[2]) for r in rows_of(jobs.customer_entity_resolution(spark, odd))}
    assert got == expected


def test_entity_resolution_matches_sql(spark, odd):
    from conftest import assert_same_rows
    assert_same_rows(jobs.customer_entity_resolution(spark, odd), odd,
                     entity.CUSTOMER_ENTITY_RESOLUTION_SQL)


def test_entity_resolution_chains(spark):
    # Made-up contacts for the test: A-B share an email, B-C a phone, D stands alone.
    rows = [("A", " X@h.io ", None), ("B", "x@H.io", "(555) 123-4567"), ("C", None, "5551234567"),
            ("D", "a at host", "123"), ("C", "c@h.io", None)]
    df = spark.createDataFrame(rows, "customer_id string, email string, phone string")
    got = {r[0]: (r[1], r[2]) for r in rows_of(entity.customer_entity_resolution(df))}
    assert got == {"A": ("A", 3), "B": ("A", 3), "C": ("A", 3), "D": ("D", 1)}


def test_entity_resolution_long_chain(spark):
    # Made-up contacts for the test: k0-k1 share a phone, k1-k2 an email, and so on.
    n = 64
    rows = []
    for i in range(n):
        email = f"e{i - i % 2}@x.io"
        phone = f"55500{(i if i % 2 else max(i - 1, 0)):04d}"
        rows.append((f"k{i:03d}", email, phone))
    df = spark.createDataFrame(rows, "customer_id string, email string, phone string")
    expected = _union_find(rows)
    got = {r[0]: (r[1], r[2]) for r in rows_of(entity.customer_entity_resolution(df))}
    assert got == expected
    assert {v for v in got.values()} == {("k000", n)}


def test_incremental_equals_full_report(spark, odd, tmp_path):
    store = str(tmp_path / "store")
    got = rows_of(jobs.incremental_agg_table_year(spark, odd, store))
    full = jobs.agg_table_year(spark, odd)
    lines, customers, products = read_inputs(spark, odd)
    counts = incremental.batch_totals(build_master(lines, customers, products))
    expected = {tuple(r[:4]): r[4] for r in rows_of(full)}
    expected_n = {tuple(r[:4]): r[5] for r in rows_of(counts)}
    assert {tuple(r[:4]): r[4] for r in got} == expected
    assert {tuple(r[:4]): r[5] for r in got} == expected_n
    # A rerun over the same store adds nothing twice.
    again = rows_of(jobs.incremental_agg_table_year(spark, odd, store))
    assert sorted(again, key=str) == sorted(got, key=str)


def test_store_skips_logged_batch(spark, tmp_path):
    store = incremental.TotalsStore(spark, str(tmp_path / "s"))
    from decimal import Decimal
    batch = spark.createDataFrame([(2017, "A", "B", "C", Decimal(1), 2)],
                                  "year int, Category string, SubCategory string, "
                                  "CustomerName string, profit_sum decimal(38,6), n_lines bigint")
    assert store.merge("2017-01", batch)
    assert not incremental.TotalsStore(spark, str(tmp_path / "s")).merge("2017-01", batch)
    assert rows_of(store.report()) == [(2017, "A", "B", "C", 1.0, 2)]


def test_snapshot_diff_classes(spark):
    old = spark.createDataFrame([("a", 1.0), ("b", 2.0), (None, 3.0), ("d", None)],
                                "CustomerName string, TotalProfit double")
    new = spark.createDataFrame([("a", 1.0), ("c", 5.0), (None, 4.0), ("d", None)],
                                "CustomerName string, TotalProfit double")
    from ordermill.operators.snapshots import diff_snapshots
    got = sorted(rows_of(diff_snapshots(old, new, "CustomerName", "TotalProfit")), key=str)
    assert got == sorted([("a", 1.0, 1.0, "same"), ("b", 2.0, None, "removed"),
                          ("c", None, 5.0, "added"), (None, 3.0, 4.0, "changed"),
                          ("d", None, None, "same")], key=str)


def test_snapshot_diff_job(spark, odd):
    got = rows_of(jobs.snapshot_diff_profit_by_customer(spark, odd, dt.datetime(2018, 7, 1)))
    new = dict(rows_of(jobs.profit_by_customer(spark, odd)))
    assert {r[0] for r in got} >= set(new)
    for name, old_t, new_t, change in got:
        if name in new:
            assert new_t == new[name]


def test_entity_rounds_send_no_table_through_the_driver(spark, odd, capsys):
    """Small files would be broadcast otherwise, and the links of many customers are small files."""
    customers = read_table(spark, odd, "customers")
    labels = customers.select("customer_id", F.col("customer_id").alias("label")).distinct()
    entity.next_labels(entity.contact_edges(customers), labels).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
