"""End-to-end jobs, one module per domain. Each job is a function of ``(spark, data_dir)``."""
