"""Composed jobs over the stored tables, each ``(spark, tables_dir) -> DataFrame``,
with SQL statements of their results where one exists, plus the stores (history
loads, first-appearance merges) and the production map run."""
