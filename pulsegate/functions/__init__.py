"""Row-level rules as Spark SQL expressions.

Each function takes and returns SQL strings for use in `selectExpr`, `where` or `F.expr`. The rules
are applied to dozens of columns at once, and a SQL string needs a single JVM call, whereas a `Column`
tree needs several per node. None of the expressions use Python UDFs.
"""
