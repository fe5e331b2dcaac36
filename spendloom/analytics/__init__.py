"""Purchasing and payables analytics over the source tables and the star schema."""
