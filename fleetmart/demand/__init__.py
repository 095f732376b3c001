"""Order demand by location and time."""
