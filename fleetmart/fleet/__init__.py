"""Car, driver and shift analytics."""
