"""End-to-end jobs over a data folder; each public job takes ``(spark, data_dir)``."""
