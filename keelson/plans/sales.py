"""Account, order, opportunity and case report jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keelson.operators import accounts as acc
from keelson.operators import sales
from keelson.sources.tables import Tables


def all_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return acc.all_accounts(t.account, t.b2b_accounts)


def revenue_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return acc.revenue_by_industry(t.account, t.b2b_accounts, t.opportunity)


def accounts_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return acc.accounts_by_industry(t.account, t.b2b_accounts)


def label_or_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    return acc.industry_labels(Tables(spark, data_dir).account)


def parse_numeric_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return acc.amount_values(Tables(spark, data_dir).opportunity)


def cases_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.cases_by_priority(Tables(spark, data_dir).case_table)


def monthly_order_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sales.monthly_order_trend(t.crm_order, t.order_item)


def recent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.recent_orders(Tables(spark, data_dir).crm_order)


def orders_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.orders_in_period(Tables(spark, data_dir).crm_order)


def date_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.date_buckets(Tables(spark, data_dir).crm_order)


def top_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_opportunities(Tables(spark, data_dir).opportunity)


def large_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.large_order_lines(Tables(spark, data_dir).order_item)


def purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sales.purchase_history(t.crm_order, t.order_item)


def recent_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.recent_cases(Tables(spark, data_dir).case_table)


def account_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.account_opportunities(Tables(spark, data_dir).opportunity)


def opportunities_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.opportunities_by_stage(Tables(spark, data_dir).opportunity)


def orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sales.orders_by_status(t.crm_order, t.order_item)
