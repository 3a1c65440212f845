"""Job that answers three recurring sales questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tablelens.operators.sales import (
    Sales,
    rank_employees_by_orders,
    count_orders_for_shipper,
    products_by_country,
)
from tablelens.plans.staging import discarding_staged
from tablelens.sources.versions import VersionedFolder


@discarding_staged()
def answer_sales_questions(
    spark: SparkSession,
    data_folder: str,
    output_folder: str,
    shipper: str,
    country: str,
) -> DataFrame:
    """Report the ``shipper`` order count, top employee by orders and top product in ``country``.

    Publishes the full ``employee_ranking`` and ``product_ranking`` and the three ``answers``, which
    it returns. A question with no matching data still gets a row, with a null answer.
    """
    sales = Sales.load(spark, data_folder, checked=True)
    with VersionedFolder(spark, output_folder).new_version() as version:
        rankings = version.write(
            employee_ranking=lambda: rank_employees_by_orders(sales),
            product_ranking=lambda: products_by_country(sales, country),
        )
        top_employee, top_product = (
            ranking.filter("row_no = 1") for ranking in rankings.values()
        )
        answers = (
            _build_answer_row(
                "shipper_orders",
                count_orders_for_shipper(sales, shipper),
                "shipper_name",
                "n_orders",
            )
            .union(
                _build_answer_row("top_employee", top_employee, "last_name", "n_orders")
            )
            .union(
                _build_answer_row(
                    "top_product", top_product, "product_name", "total_quantity"
                )
            )
        )
        return version.write(answers=answers)["answers"]


def _build_answer_row(
    question: str, top_row: DataFrame, answer_column: str, total_column: str
) -> DataFrame:
    return top_row.agg(
        lit(question).alias("question"),
        F.max(answer_column).alias("answer"),
        F.max(total_column).alias("total"),
    )
