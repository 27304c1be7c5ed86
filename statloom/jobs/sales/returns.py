"""A Spark SQL report on the order tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from statloom.sources.catalog import load_tables, run_sql

RETURNED_WIDGETS_SQL = """
    SELECT item.l_orderkey, item.l_linenumber, sale.o_custkey, product.p_name, year(sale.o_orderdate) AS order_year
    FROM lineitem AS item
    JOIN part AS product ON item.l_partkey = product.p_partkey
    JOIN orders AS sale ON item.l_orderkey = sale.o_orderkey
    WHERE item.l_returnflag = 'R' AND sale.o_orderstatus = 'F' AND product.p_name LIKE '%widget%'
    ORDER BY order_year NULLS LAST, item.l_orderkey, item.l_linenumber, product.p_name
"""


def sql_three_table_report(
    spark: SparkSession,
    data_dir: str,
    statement: str = RETURNED_WIDGETS_SQL,
    tables: Sequence[str] | None = ("lineitem", "orders", "part"),
) -> DataFrame:
    """Run a SQL statement over the named tables. By default, list returned widgets from completed orders by year.

    The default query adds sort keys after the year so that a high-volume year is not skewed into a single task.
    """
    return run_sql(spark, load_tables(spark, data_dir, tables), statement)
