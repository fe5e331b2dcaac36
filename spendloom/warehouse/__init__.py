"""Star schema tables, load jobs and reports."""
