"""Column-to-column functions built from Spark's own expressions.

Each function takes and returns a ``Column`` so that it stays inside
whole-stage code generation and composes with ``select``/``withColumn``.
"""
