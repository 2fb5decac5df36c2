"""Models trained on the source tables. Each trains on aggregates, which reduce hot keys to single rows."""
