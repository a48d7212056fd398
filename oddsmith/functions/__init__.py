"""Spark SQL expression builders.

Scorecards repeat one formula over dozens or hundreds of columns. Each expression is therefore
built as a SQL string and sent to the JVM in one call, instead of one call per ``Column`` operator.
Arguments are SQL expressions unless described as names or values.
"""
