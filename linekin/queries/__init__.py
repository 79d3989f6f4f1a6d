"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries use the default column roles. Those that write tables use a new temporary warehouse.
"""
