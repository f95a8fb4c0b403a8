"""Row-level helpers that return Spark SQL expression strings.

Pass the strings directly to `selectExpr`, `where` or `F.expr`. Each expression then takes a single JVM call
instead of several per operator, which keeps large costing plans cheap to build.
"""
