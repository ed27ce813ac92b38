"""SQL expression builders based on Spark's built-in functions, for ``selectExpr``, ``where`` and ``expr``.

Each function takes and returns Spark SQL strings. Building the same expressions with ``Column``
operators costs several JVM calls per operator, which adds up to seconds in every micro-batch.
"""
