"""Quality of deliveries over time: months with clearly more unusable values than before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions import day_first_date, plain_price, profit_decimal
from ordermill.operators.master import TYPED_LINES_CTE

# A month stands out when it has this many standard deviations more unusable values than expected.
ALERT_DEVIATIONS = 3


def delivery_quality_alerts(lines: DataFrame, deviations: float = ALERT_DEVIATIONS) -> DataFrame:
    """Per month of arrival and column: lines, unusable values, their usual share and whether to raise an alert.

    A value is unusable when it is missing or doesn't parse. The usual share is that of all
    earlier months together; the first month has none and raises no alert.
    """
    typed = {"order_date": day_first_date("order_date"), "ship_date": day_first_date("ship_date"),
             "price": plain_price("price"), "profit": profit_decimal("profit")}
    month = F.trunc(F.col("received_at").cast("timestamp_ntz").cast("date"), "month")
    months = lines.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count_if(value.isNull()).alias(name) for name, value in typed.items()])
    counts = months.select("month", "n_rows", F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(name).alias("n_bad")) for name in typed])).alias("c"))
    before = Window.partitionBy("column_name").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    share = F.col("usual_share")
    expected = F.col("n_rows") * share
    unusual = F.col("n_bad") - expected > deviations * F.sqrt(expected * (1 - share))
    return (counts.select("month", "c.column_name", "n_rows", "c.n_bad")
            .withColumn("usual_share", F.sum("n_bad").over(before) / F.sum("n_rows").over(before))
            .withColumn("alert", F.coalesce(unusual, F.lit(False))))


DELIVERY_QUALITY_ALERTS_SQL = "WITH " + TYPED_LINES_CTE.replace("SELECT row_id", "SELECT received_at, row_id") + f""", counts AS (
  SELECT CAST(date_trunc('month', received_at) AS DATE) AS month, column_name, count(*) AS n_rows,
         count(*) FILTER (WHERE bad) AS n_bad
  FROM (SELECT received_at, unnest(['order_date', 'ship_date', 'price', 'profit']) AS column_name,
               unnest([order_date IS NULL, ship_date IS NULL, price IS NULL, profit IS NULL]) AS bad FROM typed)
  GROUP BY ALL
), shares AS (
  SELECT *, CAST(sum(n_bad) OVER earlier AS DOUBLE) / CAST(sum(n_rows) OVER earlier AS DOUBLE) AS usual_share FROM counts
  WINDOW earlier AS (PARTITION BY column_name ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *, coalesce(n_bad - n_rows * usual_share > {ALERT_DEVIATIONS} * sqrt(n_rows * usual_share * (1 - usual_share)), false) AS alert
FROM shares"""
