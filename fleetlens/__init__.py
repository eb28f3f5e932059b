"""fleetlens: yearly fleet emission analytics on Spark.

The package turns spreadsheet emission reports into an annual panel (one row
per vehicle per year) and compares every vehicle with its peers. All work is
expressed as DataFrame transformations so that Catalyst plans it and Spark
executes it on any cluster size.

Layout:

* ``sources``   -- reading and writing tables, workbook manifests and grids.
* ``functions`` -- reusable column expressions (lenient numbers, missing-value
  tokens, header aliases, hashing).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks (panel clean-up,
  features, peer statistics, rollups, anomalies, forecasts, header handling).
* ``plans``     -- end-to-end jobs composed from operators (peer benchmark,
  report ingestion, publication cleaning, exports).
* ``streaming`` -- Structured Streaming versions of ingestion and rollups.
"""

__version__ = "0.1.0"
