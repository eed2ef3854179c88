"""Pipeline stages and hyperparameter search for ``pyspark.ml``."""
