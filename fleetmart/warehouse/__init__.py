"""The ten core tables: three dimensions, three facts and four reports.

Each module defines its tables as DataFrame transformations and provides a `load_` step per table
that updates the stored data. The initial load runs the same step against an empty table.
"""
