"""End-to-end jobs over a data folder.

Every query function takes ``(spark, data_dir)`` and returns a lazy
DataFrame; ``write_*`` / ``run_*`` functions persist results.
"""
