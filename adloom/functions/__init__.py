"""SQL expression builders for value parsing, date ranges, code lookups and report text.

These functions take and return Spark SQL strings for use with `selectExpr`, `where` and
`functions.expr`. A load applies them to every column of dozens of tables. With SQL strings, a whole
projection reaches the JVM in one call, whereas `Column` objects would need thousands.
"""
