"""End-to-end jobs. Each public job takes ``(spark, root)``, where ``root`` is
the folder holding the stored tables as ``<name>.parquet``, plus optional
parameters, and returns a DataFrame."""
