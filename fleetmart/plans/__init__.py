"""Pipelines that build the core tables, either materialized by the nightly run or computed on demand."""
