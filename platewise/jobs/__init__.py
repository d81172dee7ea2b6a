"""Batch jobs that load data, write reports and maintain tables.

Every job is idempotent and safe to rerun, even after a partial failure.
``platewise.jobs.queries`` runs each job end to end on a directory of Parquet tables.
"""
