"""Builders for scalar Spark SQL expressions. Each takes and returns SQL strings."""
