"""Skew-tolerant joins, window functions and graph algorithms.

Column names that begin with an underscore are reserved for these operators.
"""
