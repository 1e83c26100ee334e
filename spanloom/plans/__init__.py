"""Named queries. Each takes a SparkSession and a store directory, and returns a DataFrame.

They call the library's operators and jobs with fixed parameters, and serve as usage examples. Any output is
written under `spark.checkpoint.dir`. Most have an equivalent SQL file alongside them; see `load_reference_sql`.
"""
