"""transitkit: clean a planet-candidate catalogue, count note words, and train,
tune, evaluate and serve an L1-penalised logistic classifier, all on Spark.

Subpackages:

* ``sources``   -- readers and writers for Parquet, CSV, text and saved models.
* ``functions`` -- column expressions (tokenising, key buckets, bounds, fills).
* ``operators`` -- DataFrame-to-DataFrame building blocks.
* ``plans``     -- end-to-end jobs and reports over a folder of tables.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
