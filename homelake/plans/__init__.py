"""Data lake jobs, with one package per layer or type of analysis.

In each package, ``queries`` runs the jobs on a directory of input tables. Jobs that write output use a new scratch
directory unless given an output directory. ``sql`` holds the equivalent DuckDB reference queries for the tests.
"""
