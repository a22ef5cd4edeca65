"""Retail warehouse on Apache Spark.

Daily drops of orders, order lines and stock movements plus full customer and
product extracts become staging views, an incrementally merged order fact,
customer and product dimensions, a stock ledger, finance and marketing marts,
dashboard reports and data-quality checks.  Every model is a function from
DataFrames to a DataFrame, so Catalyst plans each one as a whole.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "jobs"]
