"""End-to-end jobs.  Each takes ``(spark, root)``, where ``root`` holds the input tables, and returns a DataFrame."""
