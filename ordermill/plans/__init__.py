"""Whole jobs over a folder of tables: each function takes ``(spark, base_dir)`` plus parameters."""
