"""Expression-level building blocks.

Most helpers return Spark SQL strings for ``selectExpr`` and ``where``, which keeps formulas readable
and sends each expression to the JVM in a single call. ``recurrences`` provides NumPy implementations
of the recursive averages that have no Spark SQL window function.
"""
