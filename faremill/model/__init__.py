"""Per-batch numerical routines for the fare network. Spark tasks call this package; it holds no data."""
