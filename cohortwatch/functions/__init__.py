"""Scalar expression builders that use only Spark's built-in functions.

They take and return Spark SQL strings, so they can be nested and passed directly to
`selectExpr`, `where` or `expr`. A base has dozens of generated columns, and Spark parses each in
one call, whereas the `Column` API would need a JVM round trip for every operator.
"""
