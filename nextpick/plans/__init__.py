"""End-to-end batch pipelines, one module per domain.

Each module contains *jobs*, which take input and output paths, and *queries*, which take
``(spark, data_dir)``, where ``data_dir`` holds the standard tables. A query that runs a job writes the
job's output to a scratch directory. The matching ``*_sql`` module defines equivalent queries in DuckDB SQL.
"""
