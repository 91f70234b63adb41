"""End-to-end jobs: each reads a folder of tables and runs one analysis.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame, leaving the
action to the caller.
"""
