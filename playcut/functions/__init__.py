"""SQL expression builders for log text, timestamps, events and code sequences.

They take and return Spark SQL strings for use in `selectExpr`, `where` or `expr`. A string reaches Spark in one
call, whereas `Column` objects need several per operator, which adds seconds of overhead for the parser alone.
"""
