"""Expose every job, stream and report as a single call on an export: `query(spark, folder) -> DataFrame`.

Jobs run end to end against a draft warehouse in the shared folder, and the query returns the rows they wrote.
Each module has a companion `*_sql` module with equivalent DuckDB SQL, which the tests use as the reference
for the query results.
"""
