"""Cross-validation that evaluates all hyperparameter settings and resamples in a few shared passes over the data.

All learned parameters, including scaling factors and spline knots, are refit on each resample's training set.
"""
