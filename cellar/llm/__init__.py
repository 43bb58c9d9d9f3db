"""Operators that turn crawled and collected text into training data.

Each module holds one operator with its general interface and one job of the
form ``job(spark, tables_dir)`` that applies it to a whole table.
"""
