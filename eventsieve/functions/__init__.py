"""Spark SQL expressions, built as strings so they can be composed and passed to ``selectExpr``."""
