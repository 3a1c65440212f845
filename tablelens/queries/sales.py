"""Reports on the six sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelens.jobs.sales import answer_sales_questions
from tablelens.operators import sales
from tablelens.operators.sales import Sales
from tablelens.plans.staging import scratch_path
from tablelens.queries.defaults import COUNTRY, SHIPPER


def orders_by_shipper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by shipper name."""
    return sales.count_orders_by_shipper(Sales.load(spark, data_dir))


def orders_by_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank employee last names by order count."""
    return sales.rank_employees_by_orders(Sales.load(spark, data_dir))


def products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product names by the total quantity ordered by customers in Germany."""
    return sales.products_by_country(Sales.load(spark, data_dir), COUNTRY)


def top_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most ordered product in each country, including ties."""
    return sales.get_top_products(Sales.load(spark, data_dir))


def sales_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with null or unmatched values for each foreign key."""
    return sales.sales_join_audit(Sales.load(spark, data_dir))


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all orders and order lines by country, shipper and employee."""
    return sales.sales_summary(Sales.load(spark, data_dir))


def sales_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the shipper's order count, the top employee and the country's top product."""
    return answer_sales_questions(
        spark, data_dir, scratch_path(spark, "sales"), SHIPPER, COUNTRY
    )
