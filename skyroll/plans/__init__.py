"""Named queries over a folder of tables.

Each function takes (spark, tables_dir), reads the tables it needs from
`<tables_dir>/<name>.parquet`, and returns the result DataFrame. Queries with a
plain-SQL statement of their result carry it as a constant beside the code
(`*_SQL`), written for DuckDB over the same tables registered as views.
"""
