"""Analytical queries, grouped by domain. Each takes DataFrames and returns a DataFrame.

``platewise.plans.queries`` runs each of them against a directory of Parquet tables.
"""
