"""tabula: tabular classification on Spark.

Load and profile tables, clean them, encode categories, split them
repeatably by key, train and tune logistic regressions, perceptrons and
random forests with ``pyspark.ml``, and report metrics as DataFrames.
Everything is a function from DataFrames to DataFrames, so Catalyst plans
the work and only vocabularies, model weights and metrics reach the driver.
"""

__version__ = "0.1.0"
