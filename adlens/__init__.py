"""adlens: display-ad and creative analytics on Spark.

The package turns ad-server feeds and their lookup files into an exposures
table, computes click-through rates per ad and display scenario, extracts
visual features from banner images, links ads to banners by the attributes
in their names, and trains and serves MLlib models that predict the CTR of a
new creative in every scenario.

Layout:

* ``functions``  column expressions and per-image NumPy helpers
* ``sources``    table schemas, feed and lookup parsing, image inventory,
                 managed tables and model storage
* ``operators``  DataFrame-to-DataFrame building blocks
* ``plans``      complete jobs that read a folder of tables
* ``streaming``  incremental versions of the ingest and CTR jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
