"""Scalar expressions that use only built-in Spark functions, with no Python UDFs.

`documents`, `places`, `sphere` and `moments` build SQL strings for `selectExpr` or `expr`. These nested
expressions are rebuilt for every batch or iteration, and a SQL string needs only one call to the JVM.
"""
