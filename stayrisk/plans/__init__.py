"""Runnable queries and jobs. Each takes a SparkSession and the directory containing the input tables.

Each ``*_sql`` module reimplements its sibling module's queries in DuckDB SQL as an independent check.
"""
