"""Workforce analytics on Spark.

Loads and validates human-resource tables (staff, departments, job titles, locations, postings and
pay rows), applies change requests in bulk with an audit trail, and builds staff and payroll
reports. Every job is a DataFrame plan of built-in Spark expressions.
"""

__version__ = "0.1.0"
