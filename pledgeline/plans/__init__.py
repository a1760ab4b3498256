"""Batch jobs. Each takes a session and a source, and returns its result as a DataFrame.

The ``*_sql`` module next to a job module is a reference implementation in plain DuckDB SQL,
written for clarity rather than scale. The tests compare the two.
"""
