"""Reports on orders and parts."""

from statloom.jobs.sales.returns import sql_three_table_report

__all__ = ["sql_three_table_report"]
