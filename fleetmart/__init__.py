"""A Spark data warehouse for a taxi fleet: batch loads, reports, audits, streaming jobs and models."""

__version__ = "0.1.0"
