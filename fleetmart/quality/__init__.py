"""Data quality checks for the warehouse's inputs and loaded tables."""
