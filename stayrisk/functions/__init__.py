"""Builders for row-wise Spark SQL expressions. They return SQL strings, which keeps wide projections cheap to plan."""
