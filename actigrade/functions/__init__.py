"""Column expression helpers. All use built-in Spark expressions, and none triggers a job."""
