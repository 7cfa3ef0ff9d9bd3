"""sheetwise: tidy report-style commodity workbooks into analysis tables on Spark.

Delivered workbook grids are reconciled into current sheets, tidied into
long fact tables, rolled into a supply ledger, joined with population and
benchmark prices, and written out, all as lazy DataFrame plans.
"""

__version__ = "0.1.0"
