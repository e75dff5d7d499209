"""Column expression helpers. Each takes columns and returns a Column without triggering a Spark job."""
