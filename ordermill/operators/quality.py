"""Data-quality checks on the inputs and consistency checks on the reports.

Every check is a handful of aggregates evaluated in one pass over its table;
only the small summary rows come back, never the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from ordermill.functions import SUM_TYPE, day_first_date, plain_price, profit_decimal
from ordermill.operators import reports as rep
from ordermill.functions.sql_text import day_first_date_sql, plain_price_sql, profit_sql
from ordermill.operators.master import MASTER_CTE, TYPED_LINES_CTE, normalize_orders

BUSINESS_COLUMNS = (
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "product_id", "quantity", "price", "discount", "profit",
)


def _n() -> Column:
    return F.count(F.lit(1))


def parse_order_dates(lines: DataFrame) -> DataFrame:
    """Each distinct raw order or ship date text, how it parses and how often it occurs."""
    both = lines.select(F.explode(F.array(
        F.struct(F.col("order_date").alias("t"), F.lit(1).alias("o"), F.lit(0).alias("s")),
        F.struct(F.col("ship_date").alias("t"), F.lit(0).alias("o"), F.lit(1).alias("s")),
    )).alias("x")).select("x.*").where(F.col("t").isNotNull())
    return (both.groupBy(F.col("t").alias("raw_text"))
            .agg(F.sum("o").cast("bigint").alias("n_order"), F.sum("s").cast("bigint").alias("n_ship"))
            .select("raw_text", day_first_date("raw_text").alias("parsed"), "n_order", "n_ship"))


def parse_prices(lines: DataFrame) -> DataFrame:
    """Each distinct raw price text, the number it converts to (or null) and its rows."""
    return (lines.where(F.col("price").isNotNull())
            .groupBy(F.col("price").alias("raw_text")).agg(_n().alias("n_rows"))
            .select("raw_text", plain_price("raw_text").alias("parsed"), "n_rows"))


def audit_missing(lines: DataFrame) -> DataFrame:
    """Missing (null) and unparsable (present but untypable) counts of four columns."""
    typed = {
        "order_date": day_first_date("order_date"),
        "ship_date": day_first_date("ship_date"),
        "price": plain_price("price"),
        "profit": profit_decimal("profit"),
    }
    aggs = [_n().alias("n_rows")]
    for name, t in typed.items():
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"{name}__missing"))
        aggs.append(F.count_if(F.col(name).isNotNull() & t.isNull()).alias(f"{name}__bad"))
    wide = lines.agg(*aggs)
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col("n_rows"),
                 F.col(f"{name}__missing").alias("n_missing"),
                 F.col(f"{name}__bad").alias("n_unparsable"))
        for name in typed
    ])).alias("x")).select("x.*")


def check_empty(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: its row count and whether it is empty."""
    parts = [df.agg(_n().alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
             for name, df in tables.items()]
    return (reduce(DataFrame.unionByName, parts)
            .withColumn("is_empty", F.col("n_rows") == 0))


def null_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Per column of one table: rows, nulls, whether all null, and the table verdict."""
    cols = df.columns
    wide = df.agg(_n().alias("n_rows"), *[F.count(F.col(f"`{c}`")).alias(f"c{i}")
                                        for i, c in enumerate(cols)])
    healthy = (F.col("n_rows") > 0) & reduce(lambda x, y: x & y,
                                              [F.col(f"c{i}") > 0 for i in range(len(cols))],
                                              F.lit(True))
    long = wide.select(healthy.alias("healthy"), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("n_rows"),
                 (F.col("n_rows") - F.col(f"c{i}")).alias("n_null"))
        for i, c in enumerate(cols)])).alias("x"))
    return long.select(F.lit(table_name).alias("table_name"), "x.column_name", "x.n_rows",
                       "x.n_null", (F.col("x.n_null") == F.col("x.n_rows")).alias("all_null"),
                       "healthy")


def check_null_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """All-null column check for every column of every table."""
    return reduce(DataFrame.unionByName, [null_columns(df, n) for n, df in tables.items()])


def _profile_value(field) -> Column:
    """A column's value as text for distinct counting; -0.0 and 0.0 count as one."""
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (DoubleType, FloatType)):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    return c.cast("string")


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, nulls, exact distinct values and text length range.

    Every non-null cell becomes a narrow (column, value) row; a first grouped
    count removes repeated values on each task before the shuffle (so a value
    held by a third of all rows costs one row per task), and a second one
    counts the distinct values per column. A pseudo-column -1 carries the row
    count, so empty tables still report every column.
    """
    fields = df.schema.fields
    cells = df.select(F.explode(F.array(
        F.struct(F.lit(-1).alias("i"), F.lit("").alias("v")),
        *[F.struct(F.lit(i).alias("i"), _profile_value(f).alias("v"))
          for i, f in enumerate(fields)])).alias("x")).select("x.*")
    values = (cells.where(F.col("v").isNotNull()).groupBy("i", "v")
              .agg(_n().alias("n")))
    per_column = values.groupBy("i").agg(
        _n().alias("nd"), F.sum("n").alias("present"),
        F.min(F.char_length("v")).alias("lo"), F.max(F.char_length("v")).alias("hi"))
    columns = df.sparkSession.createDataFrame(
        [(i, f.name, isinstance(f.dataType, StringType)) for i, f in enumerate(fields)]
        + [(-1, "", False)], "i int, column_name string, is_text boolean")
    # One row per column plus the row count: a window over the table's width.
    everyone = Window.partitionBy()
    n_rows = F.coalesce(F.max(F.when(F.col("i") == -1, F.col("present"))).over(everyone),
                        F.lit(0)).cast("bigint")
    out = columns.join(per_column, "i", "left").withColumn("n_rows", n_rows).where("i >= 0")
    return out.orderBy("i").select(
        F.lit(table_name).alias("table_name"), "column_name", "n_rows",
        (F.col("n_rows") - F.coalesce("present", F.lit(0))).cast("bigint").alias("n_null"),
        F.coalesce("nd", F.lit(0)).cast("bigint").alias("n_distinct"),
        F.when(F.col("is_text"), F.col("lo")).cast("int").alias("min_length"),
        F.when(F.col("is_text"), F.col("hi")).cast("int").alias("max_length"))


def profile_inputs(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [profile_table(df, n) for n, df in tables.items()])


def ship_before_order(lines: DataFrame) -> DataFrame:
    """Lines whose parsed ship date is earlier than their parsed order date."""
    typed = lines.select("row_id", "order_id", day_first_date("order_date").alias("order_date"),
                         day_first_date("ship_date").alias("ship_date"))
    return (typed.where(F.col("ship_date") < F.col("order_date"))
            .withColumn("days_early", F.datediff("order_date", "ship_date")))


def exact_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Line contents found on more than one row, with how many rows and files hold them."""
    return (lines.groupBy(*BUSINESS_COLUMNS)
            .agg(_n().alias("n_rows"), F.countDistinct("source_file").alias("n_files"))
            .where(F.col("n_rows") > 1)
            .select("row_id", "order_id", "n_rows", "n_files"))


def quarantine_reasons(lines: DataFrame) -> Column:
    """The reasons a raw line cannot be used, in a fixed order; empty when clean."""
    checks = [
        ("order_date", day_first_date("order_date").isNull()),
        ("ship_date", day_first_date("ship_date").isNull()),
        ("price", plain_price("price").isNull()),
        ("customer_id", F.col("customer_id").isNull()),
        ("product_id", F.col("product_id").isNull()),
        ("profit", F.col("profit").isNull()),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


QUARANTINE_COLUMNS = ("row_id", "order_id", "order_date", "ship_date", "price", "customer_id",
                      "product_id", "profit", "source_file")


def split_order_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean typed lines, quarantined raw lines with their reasons)."""
    flagged = lines.withColumn("reasons", quarantine_reasons(lines))
    bad = flagged.where(F.size("reasons") > 0).select(*QUARANTINE_COLUMNS, "reasons")
    clean = normalize_orders(flagged.where(F.size("reasons") == 0))
    return clean, bad


def quarantine_bad_order_lines(lines: DataFrame) -> DataFrame:
    return split_order_lines(lines)[1]


def write_quarantine(lines: DataFrame, clean_path: str, quarantine_path: str) -> dict[str, int]:
    """Write clean typed rows and quarantined rows to two new Parquet tables.

    Returns the input, clean and quarantined counts, read back from what was
    written, so a caller can check that nothing was lost.
    """
    clean, bad = split_order_lines(lines)
    clean.write.mode("errorifexists").parquet(clean_path)
    bad.write.mode("errorifexists").parquet(quarantine_path)
    spark = lines.sparkSession
    return {
        "input": lines.count(),
        "clean": spark.read.parquet(clean_path).count(),
        "quarantined": spark.read.parquet(quarantine_path).count(),
    }


def orphan_order_lines(lines: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Lines the inner joins drop, with the first reason they are dropped."""
    ckeys = customers.select("customer_id").distinct().withColumn("_c", F.lit(True))
    pkeys = products.select("product_id").distinct().withColumn("_p", F.lit(True))
    flagged = (lines.select("row_id", "order_id", "customer_id", "product_id")
               .join(ckeys, "customer_id", "left").join(pkeys, "product_id", "left"))
    reason = (F.when(F.col("customer_id").isNull(), "null_customer_id")
              .when(F.col("_c").isNull(), "unknown_customer")
              .when(F.col("product_id").isNull(), "null_product_id")
              .when(F.col("_p").isNull(), "unknown_product"))
    return (flagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("row_id", "order_id", "customer_id", "product_id", "reason"))


def duplicate_keys(dim: DataFrame, lines: DataFrame, key: str) -> DataFrame:
    """Keys on two or more dimension rows: rows, distinct versions and order lines using them."""
    all_cols = [F.col(f"`{c}`") for c in dim.columns]
    dups = (dim.groupBy(key)
            .agg(_n().alias("n_rows"), F.countDistinct(F.struct(*all_cols)).alias("n_versions"))
            .where(F.col("n_rows") > 1))
    uses = lines.where(F.col(key).isNotNull()).groupBy(key).agg(_n().alias("n_order_lines"))
    return (dups.join(uses, key, "left")
            .select(key, "n_rows", "n_versions",
                    F.coalesce("n_order_lines", F.lit(0)).alias("n_order_lines")))


def shared_customer_names(customers: DataFrame) -> DataFrame:
    """Names held by two or more customer keys, with the keys in binary order."""
    pairs = customers.where(F.col("customer_name").isNotNull()).select(
        "customer_name", "customer_id").distinct()
    return (pairs.groupBy("customer_name")
            .agg(F.count(F.lit(1)).alias("n_customer_ids"),
                 F.array_sort(F.collect_list("customer_id")).alias("customer_ids"))
            .where(F.col("n_customer_ids") > 1))


PROFIT_REPORT_KEYS = {
    "agg_table_year": ("year", "category", "sub_category", "customer_name"),
    "profit_by_year": ("year",),
    "profit_by_year_category": ("year", "category"),
    "profit_by_customer": ("customer_name",),
    "profit_by_customer_year": ("customer_name", "year"),
}


def reconcile_report_totals(master: DataFrame) -> DataFrame:
    """Each profit report's unrounded group sums must add up to the master total.

    One grouping-sets aggregation over the master table produces the groups
    of all five reports and the grand total (the empty set) in a single pass;
    the groups are then counted and summed per report.
    """
    cols = list(PROFIT_REPORT_KEYS["agg_table_year"])
    sets = [list(keys) for keys in PROFIT_REPORT_KEYS.values()] + [[]]
    groups = (master.groupingSets(sets, *cols)
              .agg(F.sum("profit").alias("s"), F.grouping_id().alias("gid")))

    def gid(keys) -> int:
        return sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in keys)

    name = F.lit("master")
    for report, keys in PROFIT_REPORT_KEYS.items():
        name = F.when(F.col("gid") == gid(keys), F.lit(report)).otherwise(name)
    per_set = (groups.groupBy("gid")
               .agg(_n().alias("n_groups"), F.sum("s").cast(SUM_TYPE).alias("raw_total"))
               .withColumn("report", name))
    # Every report gets a row, even over an empty master; the grand total is
    # spread to the (at most six) rows by a window.
    every = master.sparkSession.createDataFrame(
        [(r,) for r in (*PROFIT_REPORT_KEYS, "master")], "report string")
    everyone = Window.partitionBy()
    total = F.max(F.when(F.col("report") == "master", F.col("raw_total"))).over(everyone)
    out = (every.join(per_set.drop("gid"), "report", "left")
           .withColumn("master_total", total).where(F.col("report") != "master"))
    return out.select("report", F.coalesce("n_groups", F.lit(0)).cast("bigint").alias("n_groups"),
                      "raw_total", "master_total",
                      F.col("raw_total").eqNullSafe(F.col("master_total")).alias("matches"))


def reconcile_line_counts(master: DataFrame) -> DataFrame:
    """Customer-product counts, order-info rows and master rows must be one number."""
    r1 = rep.customer_product_counts(master).agg(F.sum("Count").alias("v")).withColumn("m", F.lit("r1"))
    r2 = rep.order_info(master).agg(_n().alias("v")).withColumn("m", F.lit("r2"))
    mr = master.agg(_n().alias("v")).withColumn("m", F.lit("master"))
    long = reduce(DataFrame.unionByName, [r1, r2, mr])
    wide = long.agg(*[F.coalesce(F.max(F.when(F.col("m") == k, F.col("v"))), F.lit(0))
                      .cast("bigint").alias(a) for k, a in
                      (("master", "master_rows"), ("r1", "r1_count_sum"), ("r2", "r2_rows"))])
    return wide.withColumn("consistent", (F.col("master_rows") == F.col("r1_count_sum"))
                           & (F.col("r1_count_sum") == F.col("r2_rows")))


# Reference SQL (DuckDB) over views order_lines, customers, products.
_T = "WITH " + TYPED_LINES_CTE + "\n"
PARSE_ORDER_DATES_SQL = f"""WITH texts AS (
  SELECT order_date AS t, 1 AS o, 0 AS s FROM order_lines
  UNION ALL SELECT ship_date, 0, 1 FROM order_lines
)
SELECT t AS raw_text, {day_first_date_sql("t")} AS parsed,
       CAST(sum(o) AS BIGINT) AS n_order, CAST(sum(s) AS BIGINT) AS n_ship
FROM texts WHERE t IS NOT NULL GROUP BY t"""

PARSE_PRICES_SQL = f"""SELECT price AS raw_text, {plain_price_sql("price")} AS parsed,
       count(*) AS n_rows
FROM order_lines WHERE price IS NOT NULL GROUP BY price"""

AUDIT_MISSING_SQL = f"""SELECT 'order_date' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE order_date IS NULL) AS n_missing,
       count(*) FILTER (WHERE order_date IS NOT NULL AND {day_first_date_sql("order_date")} IS NULL) AS n_unparsable
FROM order_lines
UNION ALL
SELECT 'ship_date', count(*), count(*) FILTER (WHERE ship_date IS NULL),
       count(*) FILTER (WHERE ship_date IS NOT NULL AND {day_first_date_sql("ship_date")} IS NULL)
FROM order_lines
UNION ALL
SELECT 'price', count(*), count(*) FILTER (WHERE price IS NULL),
       count(*) FILTER (WHERE price IS NOT NULL AND {plain_price_sql("price")} IS NULL)
FROM order_lines
UNION ALL
SELECT 'profit', count(*), count(*) FILTER (WHERE profit IS NULL),
       count(*) FILTER (WHERE profit IS NOT NULL AND {profit_sql("profit")} IS NULL)
FROM order_lines"""

CHECK_EMPTY_SQL = """SELECT 'order_lines' AS table_name, count(*) AS n_rows, count(*) = 0 AS is_empty FROM order_lines
UNION ALL SELECT 'customers', count(*), count(*) = 0 FROM customers
UNION ALL SELECT 'products', count(*), count(*) = 0 FROM products"""

SHIP_BEFORE_ORDER_SQL = _T + """SELECT row_id, order_id, order_date, ship_date,
       CAST(order_date - ship_date AS INTEGER) AS days_early
FROM typed WHERE ship_date < order_date"""

EXACT_DUPLICATE_LINES_SQL = """SELECT row_id, order_id, count(*) AS n_rows,
       count(DISTINCT source_file) AS n_files
FROM order_lines
GROUP BY row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id,
         quantity, price, discount, profit
HAVING count(*) > 1"""

QUARANTINE_BAD_ORDER_LINES_SQL = """SELECT row_id, order_id, order_date, ship_date, price, customer_id, product_id, profit,
       source_file, reasons FROM (
  SELECT *, list_filter([
    CASE WHEN """ + day_first_date_sql("order_date") + """ IS NULL THEN 'order_date' END,
    CASE WHEN """ + day_first_date_sql("ship_date") + """ IS NULL THEN 'ship_date' END,
    CASE WHEN """ + plain_price_sql("price") + """ IS NULL THEN 'price' END,
    CASE WHEN customer_id IS NULL THEN 'customer_id' END,
    CASE WHEN product_id IS NULL THEN 'product_id' END,
    CASE WHEN profit IS NULL THEN 'profit' END], lambda x: x IS NOT NULL) AS reasons
  FROM order_lines
) WHERE len(reasons) > 0"""

ORPHAN_ORDER_LINES_SQL = """SELECT row_id, order_id, customer_id, product_id,
  CASE WHEN customer_id IS NULL THEN 'null_customer_id'
       WHEN customer_id NOT IN (SELECT customer_id FROM customers) THEN 'unknown_customer'
       WHEN product_id IS NULL THEN 'null_product_id'
       WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product' END AS reason
FROM order_lines
WHERE customer_id IS NULL OR product_id IS NULL
   OR customer_id NOT IN (SELECT customer_id FROM customers)
   OR product_id NOT IN (SELECT product_id FROM products)"""

DUPLICATE_CUSTOMER_KEYS_SQL = """WITH d AS (
  SELECT customer_id, count(*) AS n_rows FROM customers GROUP BY ALL HAVING count(*) > 1
), v AS (
  SELECT customer_id, count(*) AS n_versions FROM (SELECT DISTINCT * FROM customers) GROUP BY ALL
), u AS (
  SELECT customer_id, count(*) AS n FROM order_lines GROUP BY ALL
)
SELECT d.customer_id, d.n_rows, v.n_versions, coalesce(u.n, 0) AS n_order_lines
FROM d JOIN v USING (customer_id) LEFT JOIN u USING (customer_id)"""

DUPLICATE_PRODUCT_KEYS_SQL = DUPLICATE_CUSTOMER_KEYS_SQL.replace("customers", "products").replace(
    "customer_id", "product_id")

SHARED_CUSTOMER_NAMES_SQL = """SELECT customer_name, count(DISTINCT customer_id) AS n_customer_ids,
       list_sort(list(DISTINCT customer_id)) AS customer_ids
FROM customers WHERE customer_name IS NOT NULL
GROUP BY customer_name HAVING count(DISTINCT customer_id) > 1"""

RECONCILE_LINE_COUNTS_SQL = "WITH " + MASTER_CTE + """,
r1 AS (SELECT customer_name, product_name, count(*) AS cnt FROM master GROUP BY ALL),
n AS (SELECT (SELECT count(*) FROM master) AS master_rows,
             (SELECT CAST(coalesce(sum(cnt), 0) AS BIGINT) FROM r1) AS r1_count_sum,
             (SELECT count(*) FROM (SELECT order_id FROM master)) AS r2_rows)
SELECT master_rows, r1_count_sum, r2_rows,
       master_rows = r1_count_sum AND r1_count_sum = r2_rows AS consistent FROM n"""


def _check_null_columns_sql() -> str:
    from ordermill.schemas import INPUT_COLUMNS
    parts = []
    for table, cols in INPUT_COLUMNS.items():
        healthy = " AND ".join(f'count("{c}") > 0' for c in cols)
        for c in cols:
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
                f'count(*) - count("{c}") AS n_null, count("{c}") = 0 AS all_null, '
                f'(count(*) > 0 AND {healthy}) AS healthy '
                f"FROM {table}")
    return "\nUNION ALL\n".join(parts)


def _profile_inputs_sql() -> str:
    from ordermill.schemas import INPUT_COLUMNS, TEXT_COLUMNS
    parts = []
    for table, cols in INPUT_COLUMNS.items():
        for c in cols:
            text = c in TEXT_COLUMNS[table]
            lo = f'CAST(min(length("{c}")) AS INTEGER)' if text else "CAST(NULL AS INTEGER)"
            hi = f'CAST(max(length("{c}")) AS INTEGER)' if text else "CAST(NULL AS INTEGER)"
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
                f'count(*) - count("{c}") AS n_null, count(DISTINCT "{c}") AS n_distinct, '
                f"{lo} AS min_length, {hi} AS max_length FROM {table}")
    return "\nUNION ALL\n".join(parts)


CHECK_NULL_COLUMNS_SQL = _check_null_columns_sql()
PROFILE_INPUTS_SQL = _profile_inputs_sql()


def _reconcile_report_totals_sql() -> str:
    parts = []
    for name, keys in PROFIT_REPORT_KEYS.items():
        parts.append(
            f"SELECT '{name}' AS report, count(*) AS n_groups, "
            f"CAST(sum(s) AS DECIMAL(38,6)) AS raw_total FROM "
            f"(SELECT sum(profit) AS s FROM master GROUP BY {', '.join(keys)})")
    return ("WITH " + MASTER_CTE + ",\nper_report AS (\n" + "\nUNION ALL\n".join(parts) + "\n),\n"
            "total AS (SELECT CAST(sum(profit) AS DECIMAL(38,6)) AS master_total FROM master)\n"
            "SELECT report, n_groups, raw_total, master_total,\n"
            "       raw_total IS NOT DISTINCT FROM master_total AS matches\n"
            "FROM per_report, total")


RECONCILE_REPORT_TOTALS_SQL = _reconcile_report_totals_sql()


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is null (the filter is pushed to the scan)."""
    return df.where(F.col(f"`{column}`").isNull())


def rows_missing_values(lines: DataFrame) -> DataFrame:
    """Raw order lines without an order date, a ship date or a usable price, for follow-up.

    A line comes once for each value it lacks, named in ``missing_column``. A date
    is missing when it is null; a price also when it is no plain number.
    """
    lacks = {"order_date": F.col("order_date").isNull(), "ship_date": F.col("ship_date").isNull(),
             "price": plain_price("price").isNull()}
    missing = F.array_compact(F.array(*(F.when(gap, F.lit(name)) for name, gap in lacks.items())))
    return lines.select(F.explode(missing).alias("missing_column"), *BUSINESS_COLUMNS)


ROWS_MISSING_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS missing_column, {', '.join(BUSINESS_COLUMNS)} FROM order_lines WHERE {value} IS NULL"
    for name, value in (("order_date", "order_date"), ("ship_date", "ship_date"), ("price", plain_price_sql("price"))))


def is_empty(df: DataFrame) -> bool:
    """True when ``df`` has no rows; stops at the first row found."""
    return df.isEmpty()


def row_count_check(df: DataFrame, min_rows: int = 2) -> DataFrame:
    """One row: the row count and whether it reaches ``min_rows``."""
    return df.agg(_n().alias("n_rows")).withColumn("passed", F.col("n_rows") >= min_rows)


def columns_check(df: DataFrame, required: list[str] | tuple[str, ...]) -> bool:
    """Every required name is a column of ``df`` (case-sensitive; order and extras ignored)."""
    return set(required) <= set(df.columns)
