"""Runnable jobs: each reads the HR tables under a root folder and returns its result DataFrame.

Every job is a function of (spark, root). Where its result can be stated in SQL, the SQL sits
beside it as a constant named ``<JOB>_SQL``, written for DuckDB over views named after the tables;
the test suite compares the two.
"""
