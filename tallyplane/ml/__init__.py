"""Estimators and models compatible with ``pyspark.ml.Pipeline``."""
