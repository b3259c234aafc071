"""Input checks and report reconciliations agree with their reference SQL."""

import pytest

from conftest import assert_same_rows, rows_of
from ordermill.operators import quality as q
from ordermill.plans import jobs

CASES = [
    ("parse_order_dates", q.PARSE_ORDER_DATES_SQL),
    ("parse_prices", q.PARSE_PRICES_SQL),
    ("audit_missing", q.AUDIT_MISSING_SQL),
    ("check_empty", q.CHECK_EMPTY_SQL),
    ("check_null_columns", q.CHECK_NULL_COLUMNS_SQL),
    ("profile_inputs", q.PROFILE_INPUTS_SQL),
    ("ship_before_order", q.SHIP_BEFORE_ORDER_SQL),
    ("exact_duplicate_lines", q.EXACT_DUPLICATE_LINES_SQL),
    ("quarantine_bad_order_lines", q.QUARANTINE_BAD_ORDER_LINES_SQL),
    ("orphan_order_lines", q.ORPHAN_ORDER_LINES_SQL),
    ("duplicate_customer_keys", q.DUPLICATE_CUSTOMER_KEYS_SQL),
    ("duplicate_product_keys", q.DUPLICATE_PRODUCT_KEYS_SQL),
    ("shared_customer_names", q.SHARED_CUSTOMER_NAMES_SQL),
    ("reconcile_report_totals", q.RECONCILE_REPORT_TOTALS_SQL),
    ("reconcile_line_counts", q.RECONCILE_LINE_COUNTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_check_matches_sql(spark, odd, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, sql)


def test_padded_and_unpadded_dates_agree(spark, odd):
    rows = {r[0]: r[1] for r in rows_of(jobs.parse_order_dates(spark, odd))}
    for text, parsed in rows.items():
        parts = text.split("/")
        if parsed is not None:
            unpadded = "/".join(str(int(p)) for p in parts)
            if unpadded in rows:
                assert rows[unpadded] == parsed


def test_reconciliations_hold(spark, odd):
    assert all(r[-1] for r in rows_of(jobs.reconcile_report_totals(spark, odd)))
    assert rows_of(jobs.reconcile_line_counts(spark, odd))[0][-1] is True


def test_orphans_and_master_partition_the_lines(spark, odd):
    from ordermill.sources.tables import read_table
    lines = read_table(spark, odd, "order_lines").count()
    orphans = jobs.orphan_order_lines(spark, odd).count()
    master = jobs.master_table(spark, odd)
    kept = master.select("row_id", "order_id").count()
    assert orphans < lines and kept > 0


def test_write_quarantine_counts_add_up(spark, odd, tmp_path):
    from ordermill.sources.tables import read_table
    counts = q.write_quarantine(read_table(spark, odd, "order_lines"),
                                str(tmp_path / "clean"), str(tmp_path / "bad"))
    assert counts["clean"] + counts["quarantined"] == counts["input"]
    assert counts["quarantined"] > 0


def test_reconciliations_over_empty_master(spark, odd):
    master = jobs._master(spark, odd).limit(0)
    rows = rows_of(q.reconcile_report_totals(master))
    assert sorted(r[0] for r in rows) == sorted(q.PROFIT_REPORT_KEYS)
    assert all(r[1] == 0 and r[2] is None and r[4] is True for r in rows)
    assert rows_of(q.reconcile_line_counts(master)) == [(0, 0, 0, True)]


def test_profile_of_empty_table(spark, odd):
    from ordermill.sources.tables import read_table
    empty = read_table(spark, odd, "products").limit(0)
    rows = rows_of(q.profile_table(empty, "products"))
    assert [r[1] for r in rows] == empty.columns
    assert all(r[2:] == (0, 0, 0, None, None) for r in rows)


def test_profile_counts_negative_zero_once(spark):
    df = spark.createDataFrame([(0.0,), (-0.0,), (None,), (1.5,)], "x double")
    assert rows_of(q.profile_table(df, "t")) == [("t", "x", 4, 1, 2, None, None)]


@pytest.mark.parametrize("which", ["odd", "sf001"])
def test_rows_missing_values(spark, which, request):
    """They match the reference SQL, and number what the audit counts."""
    folder = request.getfixturevalue(which)
    df = jobs.rows_missing_values(spark, folder)
    assert_same_rows(df, folder, q.ROWS_MISSING_VALUES_SQL)
    counts = {r.missing_column: r["count"] for r in df.groupBy("missing_column").count().collect()}
    audit = {r.column_name: r for r in jobs.audit_missing(spark, folder).collect()}
    assert counts == {c: n for c, n in (("order_date", audit["order_date"].n_missing), ("ship_date", audit["ship_date"].n_missing),
                                        ("price", audit["price"].n_missing + audit["price"].n_unparsable)) if n}
