"""End-to-end reports; each job is a function of ``(spark, data_dir)``."""
