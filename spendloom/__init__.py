"""A procure-to-pay warehouse on PySpark: slowly changing dimensions, facts, reports and data quality checks."""

__version__ = "0.2.0"
