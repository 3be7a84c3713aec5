"""Batch jobs that turn raw input files into the final tables, the report and the query results."""
