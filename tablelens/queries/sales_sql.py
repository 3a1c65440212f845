"""DuckDB SQL equivalents of the sales reports."""

from tablelens.operators.sales import FOREIGN_KEYS
from tablelens.queries.defaults import COUNTRY, SHIPPER

_ORDER_LINES_JOIN = """order_details JOIN sales_orders USING (order_id) JOIN customers USING (customer_id)
    JOIN products USING (product_id)"""

ORDERS_BY_SHIPPER = """
SELECT shipper_name, count(order_id) AS n_orders
FROM shippers LEFT JOIN sales_orders USING (shipper_id) GROUP BY shipper_name"""

ORDERS_BY_EMPLOYEE = """
SELECT row_number() OVER (ORDER BY count(*) DESC, last_name) AS row_no, last_name,
    count(*) AS n_orders
FROM sales_orders JOIN employees USING (employee_id) GROUP BY last_name"""

PRODUCTS_BY_COUNTRY = f"""
SELECT row_number() OVER (ORDER BY sum(quantity) DESC, product_name) AS row_no, product_name,
    sum(quantity)::BIGINT AS total_quantity
FROM {_ORDER_LINES_JOIN} WHERE country = '{COUNTRY}' GROUP BY product_name"""

TOP_GROUP = f"""
SELECT country, product_name, sum(quantity)::BIGINT AS total_quantity
FROM {_ORDER_LINES_JOIN} GROUP BY country, product_name
QUALIFY total_quantity = max(total_quantity) OVER (PARTITION BY country)"""

SALES_JOIN_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table}.{column}' AS link, count(*) AS n_rows, count(*) - count(a.{column}) AS n_null,
        count(a.{column}) - count(b.{column}) AS n_unmatched, count(b.{column}) AS n_matched,
        count(DISTINCT a.{column}) - count(DISTINCT b.{column}) AS n_unmatched_ids
    FROM {table} a LEFT JOIN {referenced_table} b ON a.{column} = b.{column}"""
    for table, column, referenced_table in FOREIGN_KEYS
)

SALES_SUMMARY = """
SELECT country, shipper_name, last_name, count(DISTINCT o.order_id) AS n_orders,
    count(d.order_id) AS n_lines, sum(quantity)::BIGINT AS total_quantity,
    count(DISTINCT product_name) AS n_product_names
FROM sales_orders o LEFT JOIN customers USING (customer_id) LEFT JOIN shippers USING (shipper_id)
    LEFT JOIN employees USING (employee_id) LEFT JOIN order_details d ON d.order_id = o.order_id
    LEFT JOIN products USING (product_id)
GROUP BY country, shipper_name, last_name"""

SALES_QUESTIONS = f"""
SELECT 'shipper_orders' AS question, '{SHIPPER}' AS answer, count(*) AS total
FROM sales_orders JOIN shippers USING (shipper_id) WHERE shipper_name = '{SHIPPER}'
UNION ALL
SELECT 'top_employee', first(last_name), first(n_orders)
FROM ({ORDERS_BY_EMPLOYEE}) WHERE row_no = 1
UNION ALL
SELECT 'top_product', first(product_name), first(total_quantity)
FROM ({PRODUCTS_BY_COUNTRY}) WHERE row_no = 1"""
