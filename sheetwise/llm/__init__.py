"""Operators for preparing text, page and embedding tables as training data.

Each module holds one operator over DataFrames; ``queries`` applies them to a
folder of tables.  Text work runs in Arrow batches on the executors, and
everything that relates rows to each other is a Spark shuffle, so no operator
gathers a table, a group or a vocabulary in one process.

Input tables may hold any further columns.  One named like a column that an
operator adds is replaced by it; names that begin with an underscore are kept
for the operators' own use.
"""
