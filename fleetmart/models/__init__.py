"""Prediction and scoring models built from historical fleet data."""
