"""One job per result, each a function of (spark, tables folder) returning a DataFrame.

A job reads the stored input tables it needs, builds the DataFrame plan and
hands it back unevaluated, so the caller decides whether to show, count,
collect or write it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermill.operators import analytics as a
from ordermill.operators import approx, baskets, bridge, entity, history, lifecycle, models, snapshots
from ordermill.operators import master as m
from ordermill.operators import quality as q
from ordermill.operators import reports as r
from ordermill.plans import incremental, runs, sql_reports
from ordermill.sinks.dated_csv import read_dated_csv, read_snapshots, snapshot_dates, write_dated_csv
from ordermill.sources import landing, scan
from ordermill.sources.tables import read_inputs, read_table


def _master(spark: SparkSession, folder: str) -> DataFrame:
    return m.build_master(*read_inputs(spark, folder))


def master_table(spark: SparkSession, folder: str) -> DataFrame:
    """The master table, also registered for SQL as ``master_table``."""
    return m.register_master(_master(spark, folder))


def normalize_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Type raw order lines: both dates, the price and the profit; one row per input row."""
    return m.normalize_orders(read_table(spark, folder, "order_lines"))


def customer_product_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Customer-product counts: master rows per customer name and product name (lines, not units)."""
    return r.customer_product_counts(_master(spark, folder))


def order_info(spark: SparkSession, folder: str) -> DataFrame:
    """Order info: every master row with its order, rounded profit, customer and product group."""
    return r.order_info(_master(spark, folder))


def agg_table_year(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly aggregate table: profit per year, category, sub-category and customer name, by year."""
    return r.agg_table_year(_master(spark, folder))


def profit_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Profit per order year, null year first."""
    return r.profit_by_year(_master(spark, folder))


def profit_by_year_category(spark: SparkSession, folder: str) -> DataFrame:
    """Profit per order year and category, ordered by both."""
    return r.profit_by_year_category(_master(spark, folder))


def profit_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    """All-time profit per customer name, highest first; namesakes merge."""
    return r.profit_by_customer(_master(spark, folder))


def profit_by_customer_year(spark: SparkSession, folder: str) -> DataFrame:
    """Profit per customer name and year; by year, then highest profit first."""
    return r.profit_by_customer_year(_master(spark, folder))


def report_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first ``n`` rows of the customer-product counts in a fixed order: most lines first, then by names."""
    return r.report_preview(_master(spark, folder))


# Further breakdowns.


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per order over the raw lines: lines, total parsed price, rounded total profit."""
    return a.order_totals(read_table(spark, folder, "order_lines"))


def profit_by_customer_id(spark: SparkSession, folder: str) -> DataFrame:
    """All-time profit per customer key (namesakes kept apart), highest first."""
    return a.profit_by_customer_id(_master(spark, folder))


def profit_by_ship_mode_year(spark: SparkSession, folder: str) -> DataFrame:
    """Profit and lines per raw ship-mode text and order year."""
    return a.profit_by_ship_mode_year(_master(spark, folder))


def profit_by_category_subcategory(spark: SparkSession, folder: str) -> DataFrame:
    """All-time profit and lines per category and sub-category, text compared exactly."""
    return a.profit_by_category_subcategory(_master(spark, folder))


def profit_by_region_year(spark: SparkSession, folder: str) -> DataFrame:
    """Profit and lines per customer region and order year."""
    return a.profit_by_region_year(_master(spark, folder))


def profit_by_segment_year(spark: SparkSession, folder: str) -> DataFrame:
    """Profit and lines per customer segment and order year."""
    return a.profit_by_segment_year(_master(spark, folder))


def profit_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Profit and lines per country text as given (codes and names stay apart)."""
    return a.profit_by_country(_master(spark, folder))


def profit_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Profit per calendar month of the order date, in time order, null month first."""
    return a.profit_by_month(_master(spark, folder))


def quantity_by_category_year(spark: SparkSession, folder: str) -> DataFrame:
    """Units (returns negative) and lines per category and order year."""
    return a.quantity_by_category_year(_master(spark, folder))


def loss_lines_by_discount(spark: SparkSession, folder: str) -> DataFrame:
    """Per discount level: lines, loss-making lines, their share and rounded profit."""
    return a.loss_lines_by_discount(_master(spark, folder))


def top_customers_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` most profitable customer names of each year, ties at the boundary kept."""
    return a.top_customers_per_year(_master(spark, folder))


def top_products_by_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` product names with most master rows, ties at the boundary kept."""
    return a.top_products_by_lines(_master(spark, folder))


def yoy_profit_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Per category and year: rounded profit, the previous year's and the exact change."""
    return a.yoy_profit_by_category(_master(spark, folder))


def customer_order_span(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer key: first and last order date, distinct orders and lines."""
    return a.customer_order_span(read_table(spark, folder, "order_lines"))


def ship_delay_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Days from order to shipment per raw ship mode, over lines where both dates parse."""
    return a.ship_delay_by_mode(read_table(spark, folder, "order_lines"))


# Input checks and report consistency.
def _inputs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    lines, customers, products = read_inputs(spark, folder)
    return {"order_lines": lines, "customers": customers, "products": products}


def parse_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw order or ship date text, how it parses and how often it occurs."""
    return q.parse_order_dates(read_table(spark, folder, "order_lines"))


def parse_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw price text, the number it converts to (or null) and its rows."""
    return q.parse_prices(read_table(spark, folder, "order_lines"))


def audit_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Missing (null) and unparsable (present but untypable) counts of four columns."""
    return q.audit_missing(read_table(spark, folder, "order_lines"))


def check_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Per table: its row count and whether it is empty."""
    return q.check_empty(_inputs(spark, folder))


def check_null_columns(spark: SparkSession, folder: str) -> DataFrame:
    """All-null column check for every column of every table."""
    return q.check_null_columns(_inputs(spark, folder))


def profile_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Per input column: rows, nulls, exact distinct values and text length range."""
    return q.profile_inputs(_inputs(spark, folder))


def ship_before_order(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose parsed ship date is earlier than their parsed order date."""
    return q.ship_before_order(read_table(spark, folder, "order_lines"))


def exact_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line contents found on more than one row, with how many rows and files hold them."""
    return q.exact_duplicate_lines(read_table(spark, folder, "order_lines"))


def quarantine_bad_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines missing or failing to parse a required value, with every reason."""
    return q.quarantine_bad_order_lines(read_table(spark, folder, "order_lines"))


def orphan_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines the inner joins drop, with the first reason they are dropped."""
    return q.orphan_order_lines(*read_inputs(spark, folder))


def duplicate_customer_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys on two or more dimension rows: rows, distinct versions and order lines using them."""
    return q.duplicate_keys(read_table(spark, folder, "customers"),
                            read_table(spark, folder, "order_lines"), "customer_id")


def duplicate_product_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys on two or more dimension rows: rows, distinct versions and order lines using them."""
    return q.duplicate_keys(read_table(spark, folder, "products"),
                            read_table(spark, folder, "order_lines"), "product_id")


def shared_customer_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names held by two or more customer keys, with the keys in binary order."""
    return q.shared_customer_names(read_table(spark, folder, "customers"))


def reconcile_report_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each profit report's unrounded group sums must add up to the master total."""
    return q.reconcile_report_totals(_master(spark, folder))


def reconcile_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Customer-product counts, order-info rows and master rows must be one number."""
    return q.reconcile_line_counts(_master(spark, folder))


# Landed raw files and whole runs.
def _landed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_files")


def input_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: present, file count, zero-byte files and total bytes; listing only."""
    return landing.input_manifest(_landed(spark, folder))


def scan_orders_json(spark: SparkSession, folder: str) -> DataFrame:
    """Order objects of every landed order file (JSON arrays or JSON lines)."""
    return scan.scan_orders(_landed(spark, folder))


def scan_customers_xlsx(spark: SparkSession, folder: str) -> DataFrame:
    """Data rows of every landed customer workbook, eleven text columns each."""
    return scan.scan_customers(_landed(spark, folder))


def scan_products_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Product records of every landed CSV file with the expected header."""
    return scan.scan_products(_landed(spark, folder))


def quarantine_unreadable_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files whose reader yields no rows, with the first reason that holds."""
    return scan.quarantine_unreadable_files(_landed(spark, folder))


def dedupe_resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files repeating an earlier file of the same source byte for byte."""
    return landing.dedupe_resent_files(_landed(spark, folder))


def guarded_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per source: files, rows read, all-null columns, status and the run verdict."""
    return scan.guarded_load(_landed(spark, folder))


def validate_reports(spark: SparkSession, folder: str, min_rows: int = 2) -> DataFrame:
    """Row and column checks of the seven reports over one evaluation of the join."""
    return runs.validate_reports(runs.cached_master(runs.tables_inputs(spark, folder)), min_rows)


def publish_reports(spark: SparkSession, folder: str, root: str, run_date) -> DataFrame:
    """Publish mode over the stored tables: seven dated CSV snapshots under ``root``."""
    return runs.publish_reports(runs.tables_inputs(spark, folder), root, run_date)


def publish_reports_from_landing(spark: SparkSession, folder: str, root: str, run_date) -> DataFrame:
    """Publish mode over the landed raw files of ``folder``."""
    return runs.publish_reports_from_landing(_landed(spark, folder), root, run_date)


def dated_csv_sink(spark: SparkSession, folder: str, root: str, run_date) -> DataFrame:
    """Write the customer-product counts as a dated snapshot and read it back from exactly that folder."""
    report = r.customer_product_counts(_master(spark, folder))
    path = write_dated_csv(report, root, "customer_product_counts", run_date)
    return read_dated_csv(spark, path, report.schema)


# Estimates and entity resolution.
def approx_distinct_customers_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customer keys ordering in each order year (null year included)."""
    return approx.approx_distinct_customers_by_year(read_table(spark, folder, "order_lines"))


def approx_profit_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line profit per category."""
    return approx.approx_profit_quantiles_by_category(_master(spark, folder))


def approx_heavy_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product keys holding at least ``min_share`` of all order lines, with their share."""
    return approx.heavy_products(read_table(spark, folder, "order_lines"))


def customer_entity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct customer key: its entity (smallest linked key) and the entity's size."""
    return entity.customer_entity_resolution(read_table(spark, folder, "customers"))


def incremental_agg_table_year(spark: SparkSession, folder: str, store_folder: str) -> DataFrame:
    """Merge the order lines month by month of arrival into totals kept in ``store_folder``."""
    lines, customers, products = read_inputs(spark, folder)
    return incremental.merge_by_received_month(
        lines, customers, products, incremental.TotalsStore(spark, store_folder))


def snapshot_diff_profit_by_customer(spark: SparkSession, folder: str, cutoff) -> DataFrame:
    """Profit per customer name before ``cutoff`` (by arrival) against all lines."""
    return snapshots.profit_by_customer_change(*read_inputs(spark, folder), cutoff)


# Models.
def loss_line_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train on earlier years' lines (label: profit below zero), score the last year's lines."""
    return models.loss_line_classifier(_master(spark, folder))


def customer_value_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """k-means on standardized recency, frequency and profit; clusters named by value."""
    return models.customer_value_clusters(_master(spark, folder))


def profit_forecast_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Next year's quarterly profit per category from a trend plus quarter-of-year fit."""
    return models.profit_forecast_by_category(_master(spark, folder))


def profit_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """All-time profit and lines per product name, highest profit first."""
    return a.profit_by_product(_master(spark, folder))


def profit_by_state_year(spark: SparkSession, folder: str) -> DataFrame:
    """Profit and lines per customer state and order year."""
    return a.profit_by_state_year(_master(spark, folder))


def repeat_customers_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per order year: customer keys ordering, those who also ordered the year before, and the rate."""
    return a.repeat_customers_by_year(read_table(spark, folder, "order_lines"))


# The dimension joins on their own, and SQL over the registered master view.
def join_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order lines with their customer rows (inner join on customer_id)."""
    lines, customers, _ = read_inputs(spark, folder)
    joined = m.join_customers(m.normalize_orders(lines), customers)
    return joined.select(*m.TYPED_ORDER_COLUMNS, *m.CUSTOMER_COLUMNS)


def join_products(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order lines with their product rows (inner join on product_id)."""
    lines, _, products = read_inputs(spark, folder)
    joined = m.join_products(m.normalize_orders(lines), products)
    return joined.select(*m.TYPED_ORDER_COLUMNS, *m.PRODUCT_COLUMNS)


def sql_master_view(spark: SparkSession, folder: str) -> DataFrame:
    """Profit per order year written as Spark SQL over the master_table view."""
    return sql_reports.sql_report(spark, "profit_by_year", _master(spark, folder))


def discount_band_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Profit over price per discount band and product category."""
    return a.discount_band_margin(_master(spark, folder))


def rows_missing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines without an order date, a ship date or a usable price, once per missing value."""
    return q.rows_missing_values(read_table(spark, folder, "order_lines"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products in one order: orders with both, with each, and the lift over chance."""
    return baskets.products_bought_together(read_table(spark, folder, "order_lines"))


def profit_bridge_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per order year: the steps from delivered to reported profit."""
    return bridge.profit_bridge_by_year(*read_inputs(spark, folder))


def customer_master_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of every customer's details over the landed workbooks, with their validity."""
    return history.customer_versions(history.delivered_customers(_landed(spark, folder)))


def published_profit_history(spark: SparkSession, root: str) -> DataFrame:
    """Every published profit per year and category under ``root``, with its change from run to run."""
    report = "profit_by_year_category"
    run_dates = snapshot_dates(spark, root, report)
    if not run_dates:
        raise runs.MissingInputError(f"no snapshots of {report} under {root}")
    schema = StructType.fromDDL("year int, Category string, TotalProfit double")
    history = read_snapshots(spark, root, report, run_dates, schema)
    return snapshots.restatements(history, run_dates, ("year", "Category"), "TotalProfit")


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products for each customer that they have not ordered yet, learned from all orders."""
    return baskets.product_recommendations(read_table(spark, folder, "order_lines"), read_table(spark, folder, "products"))


def returns_with_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Every returned line with the customer's latest earlier purchase of the product, if any."""
    return lifecycle.returns_with_purchase(read_table(spark, folder, "order_lines"))


def customer_cohort_value(spark: SparkSession, folder: str) -> DataFrame:
    """Per quarter of new customers and quarters since: those still ordering and the profit so far."""
    return lifecycle.customer_cohort_value(read_table(spark, folder, "order_lines"))


def delivery_quality_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of arrival and column: unusable values and whether they are clearly more than usual."""
    return runs.watch_deliveries(read_table(spark, folder, "order_lines"))


def publish_reports_counted_once(spark: SparkSession, folder: str, root: str, run_date) -> DataFrame:
    """Publish mode with every line, customer and product counted once."""
    return runs.publish_reports_counted_once(runs.tables_inputs(spark, folder), root, run_date)


def shareable_master_extract(spark: SparkSession, folder: str, secret: str, root: str, run_date) -> DataFrame:
    """The master table without identifying details, also written as a dated CSV snapshot."""
    return runs.publish_shareable_extract(runs.tables_inputs(spark, folder), secret, root, run_date)
