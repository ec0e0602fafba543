"""Built-in jobs and reports that run on a directory of recorded raw inputs.

Every public function in these modules takes a SparkSession and that directory, and returns a DataFrame. Intermediate
output is written to a new subdirectory of ``spark.checkpoint.dir``. See the README for the input tables.
"""
