"""Sales analytics over orders, order lines, customers, products, employees and shippers.

Results are grouped by name, so entities with the same name are merged and nulls form one group.
Grouping is case- and whitespace-sensitive. Facts are pre-aggregated by ID before names are joined,
which avoids skew on hot keys.
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tablelens.operators.ordering import sort_rows, top_group
from tablelens.plans.concurrency import map_concurrently
from tablelens.plans.joins import join_lookup
from tablelens.sources.tables import load_checked, load_table

# Each foreign key as (table, column, referenced table).
FOREIGN_KEYS = (
    ("sales_orders", "customer_id", "customers"),
    ("sales_orders", "employee_id", "employees"),
    ("sales_orders", "shipper_id", "shippers"),
    ("order_details", "order_id", "sales_orders"),
    ("order_details", "product_id", "products"),
)


@dataclass(frozen=True)
class Sales:
    """The six sales tables. All except ``order_details`` have a unique primary key."""

    sales_orders: DataFrame
    order_details: DataFrame
    customers: DataFrame
    products: DataFrame
    employees: DataFrame
    shippers: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, checked: bool = False) -> Sales:
        """Load the tables from ``data_dir``, validating their columns first if ``checked``."""
        table_names = [field.name for field in fields(cls)]
        if checked:
            return cls(
                *map_concurrently(
                    spark, partial(load_checked, spark, data_dir), table_names
                )
            )
        return cls(*(load_table(spark, data_dir, name) for name in table_names))


def _count_orders_by(sales: Sales, key_col: str) -> DataFrame:
    return sales.sales_orders.groupBy(key_col).agg(expr("count(*) AS n_orders"))


def count_orders_by_shipper(sales: Sales) -> DataFrame:
    """Return ``n_orders`` per shipper name, with 0 for shippers that have no orders."""
    return (
        sales.shippers.join(_count_orders_by(sales, "shipper_id"), "shipper_id", "left")
        .groupBy("shipper_name")
        .agg(expr("coalesce(sum(n_orders), 0) AS n_orders"))
    )


def count_orders_for_shipper(sales: Sales, shipper_name: str) -> DataFrame:
    """Return one row with ``shipper_name`` and ``n_orders`` (0 if no name matches exactly)."""
    shipper_counts = count_orders_by_shipper(sales).filter(
        col("shipper_name") == shipper_name
    )
    return shipper_counts.agg(
        lit(shipper_name).alias("shipper_name"),
        expr("coalesce(sum(n_orders), 0) AS n_orders"),
    )


def rank_employees_by_orders(sales: Sales) -> DataFrame:
    """Rank employee last names in ``row_no`` by descending ``n_orders``, breaking ties by name."""
    totals = (
        _count_orders_by(sales, "employee_id")
        .join(sales.employees, "employee_id")
        .groupBy("last_name")
        .agg(expr("sum(n_orders) AS n_orders"))
    )
    return sort_rows(totals, "n_orders", ascending=False)


def sum_product_quantities(sales: Sales, country: str | None = None) -> DataFrame:
    """Return ``total_quantity`` per customer country and product name, optionally for one country.

    Order lines with no matching order, customer or product are dropped.
    """
    customers = sales.customers.select("customer_id", "country")
    if country is not None:
        customers = customers.filter(col("country") == country)
    orders = sales.sales_orders.select("order_id", "customer_id")
    order_countries = join_lookup(orders, customers, "customer_id").select(
        "order_id", "country"
    )
    return (
        join_lookup(sales.order_details, order_countries, "order_id")
        .groupBy("country", "product_id")
        .agg(expr("sum(quantity) AS quantity"))
        .join(sales.products, "product_id")
        .groupBy("country", "product_name")
        .agg(expr("sum(quantity) AS total_quantity"))
    )


def products_by_country(sales: Sales, country: str) -> DataFrame:
    """Rank product names in ``row_no`` by descending quantity ordered from ``country``."""
    totals = sum_product_quantities(sales, country).drop("country")
    return sort_rows(totals, "total_quantity", ascending=False)


def get_top_products(sales: Sales) -> DataFrame:
    """Return the top product by quantity for each country, including ties."""
    totals = sum_product_quantities(sales).filter("total_quantity IS NOT NULL")
    return top_group(
        totals, "total_quantity", "product_name", with_ties=True, within=["country"]
    )


def sales_join_audit(sales: Sales) -> DataFrame:
    """Audit referential integrity by counting matched, null and unmatched rows per foreign key."""

    def audit_foreign_key(table: str, column: str, referenced_table: str) -> DataFrame:
        key_counts = getattr(sales, table).groupBy(col(column).alias("id")).count()
        primary_keys = getattr(sales, referenced_table).selectExpr(
            f"{column} AS id", "true AS is_known"
        )
        is_unmatched = "id IS NOT NULL AND is_known IS NULL"
        return key_counts.join(primary_keys, "id", "left").selectExpr(
            f"'{table}.{column}' AS link",
            "sum(count) AS n_rows",
            "sum(count) FILTER (WHERE id IS NULL) AS n_null",
            f"sum(count) FILTER (WHERE {is_unmatched}) AS n_unmatched",
            "sum(count) FILTER (WHERE is_known) AS n_matched",
            f"count_if({is_unmatched}) AS n_unmatched_ids",
        )

    return reduce(
        DataFrame.unionByName, (audit_foreign_key(*fk) for fk in FOREIGN_KEYS)
    ).fillna(0)


def sales_summary(sales: Sales) -> DataFrame:
    """Total orders, lines, quantity and distinct product names per country, shipper and employee.

    Every order is counted, including those without lines. An unmatched customer, shipper or
    employee yields a null group key. Lines with no matching order are dropped.
    """
    group_cols = ["country", "shipper_name", "last_name"]
    orders = sales.sales_orders
    for dimension, join_key, label_col in (
        (sales.shippers, "shipper_id", "shipper_name"),
        (sales.employees, "employee_id", "last_name"),
        (sales.customers, "customer_id", "country"),
    ):
        orders = join_lookup(
            orders,
            dimension.select(join_key, label_col),
            join_key,
            "left",
            sales.sales_orders,
        )

    # Add one marker row per order so each order is counted once without a distinct count.
    order_lines = join_lookup(sales.order_details, sales.products, "product_id", "left")
    lines_with_markers = order_lines.selectExpr(
        "order_id", "product_name", "quantity", "true AS is_line"
    ).union(sales.sales_orders.selectExpr("order_id", "NULL", "NULL", "false"))
    return (
        join_lookup(
            lines_with_markers,
            orders.select("order_id", *group_cols),
            "order_id",
            typical_rows=sales.order_details,
        )
        .groupBy(*group_cols)
        .agg(
            expr("count_if(NOT is_line) AS n_orders"),
            expr("count_if(is_line) AS n_lines"),
            expr("sum(quantity) AS total_quantity"),
            expr("count(DISTINCT product_name) AS n_product_names"),
        )
    )
