"""Regression and classification models as `pyspark.ml` stages, with diagnostics and persistence."""
