"""Individual steps of the three pipeline stages, exposed as queries to trace a metric to its source.

Each takes a session and a data directory, and runs one step of the production jobs on full tables.
"""
