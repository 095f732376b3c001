"""Corrections for late-arriving data missed by the nightly load's high-water marks."""
