"""cellar: wine-quality classification and data-quality jobs on Apache Spark.

The package reads lab measurement tables and raw semicolon-separated lab
exports, profiles and validates them, trains and cross-validates grade
classifiers with ``pyspark.ml``, scores new samples with stored models and
reports weighted F1 and related quality metrics.  Every job is a function of a
``SparkSession`` and a folder of tables that returns a ``DataFrame``.

Sub-packages:

* ``sources``   -- table readers, raw export parsing, storage (URIs, models)
* ``functions`` -- reusable column expressions and small DataFrame helpers
* ``operators`` -- ML building blocks: splits, folds, pipelines, tuning
* ``plans``     -- the jobs themselves, one function per report or pipeline
* ``streaming`` -- Structured Streaming jobs with checkpointed, exactly-once sinks
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
