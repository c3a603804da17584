"""Order, opportunity and case reports over the stored CRM tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions.columns import date_bucket, date_text, label_or_unknown, num
from keelson.operators.common import top_n, top_n_per_key

DEFAULT_AS_OF = dt.date(2025, 1, 1)


def _date_lit(d) -> F.Column:
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)))


def cases_by_priority(case_table: DataFrame, status: str | None = None) -> DataFrame:
    """Case count per priority label, optionally for one exact status."""
    cases = case_table if status is None else case_table.filter(F.col("status") == F.lit(status))
    return (cases.groupBy(label_or_unknown("priority").alias("priority"))
            .agg(F.count(F.lit(1)).alias("case_count"))
            .orderBy(F.col("case_count").desc(), F.col("priority")))


def order_item_totals(order_item: DataFrame) -> DataFrame:
    """Sum of readable line totals per order id (NULL when none parse)."""
    return (order_item.select("order_id", num("total_price").alias("line_total"))
            .groupBy("order_id").agg(F.sum("line_total").alias("item_total")))


def monthly_order_trend(crm_order: DataFrame, order_item: DataFrame,
                        as_of=DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Orders and item revenue per calendar month of the effective date, for
    orders dated on or after ``as_of`` minus ``months`` months.

    Items are summed per order before the join (one row per order), so the
    join is one-to-one on order id and no order is counted twice.
    """
    since = F.add_months(_date_lit(as_of), -months)
    orders = (crm_order.select("id", date_text("effective_date").alias("d"))
              .filter(F.col("d") >= since))
    items = order_item_totals(order_item)
    joined = orders.join(items, orders.id == items.order_id, "left")
    return (joined.groupBy(F.trunc("d", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.coalesce(F.sum("item_total"), F.lit(0)).cast("decimal(38,2)")
                 .alias("total_revenue"))
            .orderBy("month"))


def _order_listing(orders: DataFrame) -> DataFrame:
    return (orders.select("id", F.col("wc_order_id_c").alias("order_id"), "account_id",
                          "status", "effective_date", date_text("effective_date").alias("_d"))
            )


def recent_orders(crm_order: DataFrame, as_of=DEFAULT_AS_OF, months: int = 2) -> DataFrame:
    """Orders dated on or after ``as_of`` minus ``months`` months, newest first."""
    since = F.add_months(_date_lit(as_of), -months)
    return (_order_listing(crm_order).filter(F.col("_d") >= since)
            .orderBy(F.col("_d").desc(), F.col("id")).drop("_d"))


def orders_in_period(crm_order: DataFrame, start="2024-01-01", end="2024-07-01",
                     status: str | None = None) -> DataFrame:
    """Orders whose effective date lies in ``[start, end)``, optionally of one
    exact status, newest first."""
    rows = _order_listing(crm_order).filter(
        (F.col("_d") >= _date_lit(start)) & (F.col("_d") < _date_lit(end)))
    if status is not None:
        rows = rows.filter(F.col("status") == F.lit(status))
    return rows.orderBy(F.col("_d").desc(), F.col("id")).drop("_d")


def date_buckets(crm_order: DataFrame) -> DataFrame:
    """Month and year of every order's effective date text (NULL if invalid)."""
    return crm_order.select("id", "effective_date",
                            date_bucket("effective_date", "month").alias("month"),
                            F.year(date_text("effective_date")).alias("year"))


def top_opportunities(opportunity: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest opportunities by numeric amount, ties by id."""
    rows = (opportunity.select("id", "name", "stage", "amount",
                               num("amount").alias("amount_value"), "close_date", "account_id")
            .filter(F.col("amount_value").isNotNull()))
    ranked = top_n(rows, n, [F.col("amount_value").desc(), F.col("id")])
    return ranked.select("rank", "id", "name", "stage", "amount", "amount_value",
                         "close_date", "account_id").orderBy("rank")


def numeric_threshold(df: DataFrame, column: str, minimum, keep: list[str],
                      value_name: str = "value") -> DataFrame:
    """Rows whose numeric text ``column`` is strictly above ``minimum``
    (revenue, employee counts, line totals); unreadable text never passes.
    ``keep`` columns are returned beside the parsed value."""
    return (df.select(*keep, num(column).alias(value_name))
            .filter(F.col(value_name) > F.lit(minimum).cast("decimal(18,2)")))


def large_order_lines(order_item: DataFrame, minimum=1000) -> DataFrame:
    """Order lines whose numeric total is strictly above ``minimum``."""
    return numeric_threshold(order_item, "total_price", minimum,
                             ["id", "order_id", "total_price"], "total_value")


def purchase_history(crm_order: DataFrame, order_item: DataFrame, n: int = 20) -> DataFrame:
    """Latest ``n`` orders of every account, by effective-date text (NULL
    last) then id, each with the sum of its items' totals (0 when none).

    The per-account limit runs before the shuffle, so a hot account sends at
    most ``n`` orders per map task; item totals are pre-summed per order.
    """
    orders = crm_order.filter(F.col("account_id").isNotNull())
    ranked = top_n_per_key(orders, "account_id", n,
                           [F.col("effective_date").desc_nulls_last(), F.col("id")])
    items = order_item_totals(order_item)
    joined = ranked.join(items, ranked.id == items.order_id, "left")
    return joined.select(
        "account_id", "rank", "id",
        F.coalesce(F.col("wc_order_id_c"), F.col("id")).alias("order_id"),
        "status", "effective_date",
        F.coalesce(F.col("item_total"), F.lit(0)).cast("decimal(38,2)").alias("total_price"))


def recent_cases(case_table: DataFrame, n: int = 10) -> DataFrame:
    """Latest ``n`` cases of every account by last_modified (NULL last), then id."""
    cases = case_table.filter(F.col("account_id").isNotNull())
    ranked = top_n_per_key(cases, "account_id", n,
                           [F.col("last_modified").desc_nulls_last(), F.col("id")])
    return ranked.select("account_id", "rank", "id", "subject", "status", "priority",
                         "last_modified")


def account_opportunities(opportunity: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest opportunities of every account by numeric amount
    (unreadable amounts last), then id."""
    opps = (opportunity.filter(F.col("account_id").isNotNull())
            .withColumn("_v", num("amount")))
    ranked = top_n_per_key(opps, "account_id", n,
                           [F.col("_v").desc_nulls_last(), F.col("id")])
    return ranked.select("account_id", "rank", "id", "name", "stage", "amount", "close_date")


def opportunities_by_stage(opportunity: DataFrame) -> DataFrame:
    """Sales pipeline per stage label: opportunity count, how many have a
    readable amount, and their total and average amount."""
    v = num("amount")
    return (opportunity.groupBy(label_or_unknown("stage").alias("stage"))
            .agg(F.count(F.lit(1)).alias("opportunity_count"),
                 F.count(v).alias("priced_count"),
                 F.sum(v).cast("decimal(38,2)").alias("total_amount"),
                 F.avg(v).cast("double").alias("avg_amount"))
            .orderBy(F.col("total_amount").desc_nulls_last(), F.col("stage")))


def orders_by_status(crm_order: DataFrame, order_item: DataFrame) -> DataFrame:
    """Orders and item revenue per order-status label. Items are summed per
    order first, so each order counts once."""
    items = order_item_totals(order_item)
    joined = crm_order.select("id", "status").join(items, F.col("id") == items.order_id, "left")
    return (joined.groupBy(label_or_unknown("status").alias("status"))
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.coalesce(F.sum("item_total"), F.lit(0)).cast("decimal(38,2)")
                 .alias("item_revenue"))
            .orderBy(F.col("order_count").desc(), F.col("status")))


_NUM = "TRY_CAST(trim({c}, ' ') AS DECIMAL(18,2))"
_DATE = "try_strptime({c}, '%Y-%m-%d')::DATE"

CASES_BY_PRIORITY_SQL = """
SELECT coalesce(nullif(trim(priority, ' '), ''), 'Unknown') AS priority,
       CAST(count(*) AS BIGINT) AS case_count
FROM case_table GROUP BY 1 ORDER BY case_count DESC, priority
"""

MONTHLY_ORDER_TREND_SQL = f"""
WITH o AS (
  SELECT id, {_DATE.format(c='effective_date')} AS d FROM crm_order
), items AS (
  SELECT order_id, sum({_NUM.format(c='total_price')}) AS s FROM order_item GROUP BY order_id
)
SELECT date_trunc('month', o.d)::DATE AS month, CAST(count(*) AS BIGINT) AS order_count,
       CAST(coalesce(sum(items.s), 0) AS DECIMAL(38,2)) AS total_revenue
FROM o LEFT JOIN items ON items.order_id = o.id
WHERE o.d >= DATE '2025-01-01' - INTERVAL 6 MONTH
GROUP BY 1 ORDER BY 1
"""

RECENT_ORDERS_SQL = f"""
SELECT id, wc_order_id_c AS order_id, account_id, status, effective_date
FROM crm_order
WHERE {_DATE.format(c='effective_date')} >= DATE '2025-01-01' - INTERVAL 2 MONTH
ORDER BY {_DATE.format(c='effective_date')} DESC, id
"""

ORDERS_IN_PERIOD_SQL = f"""
SELECT id, wc_order_id_c AS order_id, account_id, status, effective_date
FROM crm_order
WHERE {_DATE.format(c='effective_date')} >= DATE '2024-01-01'
  AND {_DATE.format(c='effective_date')} < DATE '2024-07-01'
ORDER BY {_DATE.format(c='effective_date')} DESC, id
"""

DATE_BUCKETS_SQL = f"""
SELECT id, effective_date, date_trunc('month', {_DATE.format(c='effective_date')})::DATE AS month,
       CAST(year({_DATE.format(c='effective_date')}) AS INTEGER) AS year
FROM crm_order
"""

TOP_OPPORTUNITIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY v DESC, id) AS INTEGER) AS rank, id, name, stage, amount,
       v AS amount_value, close_date, account_id
FROM (SELECT *, {_NUM.format(c='amount')} AS v FROM opportunity) t
WHERE v IS NOT NULL ORDER BY v DESC, id LIMIT 10
"""

LARGE_ORDER_LINES_SQL = f"""
SELECT id, order_id, total_price, {_NUM.format(c='total_price')} AS total_value
FROM order_item WHERE {_NUM.format(c='total_price')} > 1000
"""

PURCHASE_HISTORY_SQL = f"""
WITH items AS (
  SELECT order_id, sum({_NUM.format(c='total_price')}) AS s FROM order_item GROUP BY order_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY account_id
                               ORDER BY effective_date COLLATE "C" DESC NULLS LAST, id COLLATE "C") AS rk
  FROM crm_order WHERE account_id IS NOT NULL
)
SELECT account_id, CAST(rk AS INTEGER) AS rank, id, coalesce(wc_order_id_c, id) AS order_id, status,
       effective_date, CAST(coalesce(items.s, 0) AS DECIMAL(38,2)) AS total_price
FROM ranked LEFT JOIN items ON items.order_id = ranked.id
WHERE rk <= 20
"""

RECENT_CASES_SQL = """
SELECT account_id, CAST(rk AS INTEGER) AS rank, id, subject, status, priority, last_modified
FROM (SELECT *, row_number() OVER (PARTITION BY account_id
                                   ORDER BY last_modified DESC NULLS LAST, id) AS rk
      FROM case_table WHERE account_id IS NOT NULL) t
WHERE rk <= 10
"""

ACCOUNT_OPPORTUNITIES_SQL = f"""
SELECT account_id, CAST(rk AS INTEGER) AS rank, id, name, stage, amount, close_date
FROM (SELECT *, row_number() OVER (PARTITION BY account_id
                                   ORDER BY {_NUM.format(c='amount')} DESC NULLS LAST, id) AS rk
      FROM opportunity WHERE account_id IS NOT NULL) t
WHERE rk <= 10
"""

OPPORTUNITIES_BY_STAGE_SQL = f"""
SELECT coalesce(nullif(trim(stage, ' '), ''), 'Unknown') AS stage,
       CAST(count(*) AS BIGINT) AS opportunity_count,
       CAST(count({_NUM.format(c='amount')}) AS BIGINT) AS priced_count,
       CAST(sum({_NUM.format(c='amount')}) AS DECIMAL(38,2)) AS total_amount,
       CAST(avg({_NUM.format(c='amount')}) AS DOUBLE) AS avg_amount
FROM opportunity GROUP BY 1 ORDER BY total_amount DESC NULLS LAST, stage
"""

ORDERS_BY_STATUS_SQL = f"""
WITH items AS (
  SELECT order_id, sum({_NUM.format(c='total_price')}) AS s FROM order_item GROUP BY order_id
)
SELECT coalesce(nullif(trim(o.status, ' '), ''), 'Unknown') AS status,
       CAST(count(*) AS BIGINT) AS order_count,
       CAST(coalesce(sum(items.s), 0) AS DECIMAL(38,2)) AS item_revenue
FROM crm_order o LEFT JOIN items ON items.order_id = o.id
GROUP BY 1 ORDER BY order_count DESC, status
"""
