"""Data quality checks that return failing rows, and runners that count failures and assign a status."""
