"""The trip jobs and reports, each a function of ``(spark, data_dir)``."""
