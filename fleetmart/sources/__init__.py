"""The warehouse's inputs: four operational tables and two file drops."""
