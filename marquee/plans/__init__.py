"""Catalogue analyses.

Each analysis is a function from DataFrames to a DataFrame. Its ``query_`` wrapper runs it on a
directory of tables, and the matching ``_sql`` module defines the equivalent DuckDB SQL query.
"""
