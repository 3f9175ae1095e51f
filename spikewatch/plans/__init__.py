"""Ready-to-run queries: each takes a SparkSession and a folder of input tables, and returns a DataFrame.

A plan configures jobs and operators for one scenario (see ``scenario``). Plans that write data use a
new warehouse in the shared scratch folder. Each module has a matching ``*_sql`` module with reference
queries in plain DuckDB SQL, which the tests compare the plans against.
"""
