"""Tests for k-NN predictions over many values of k at once."""

import tracemalloc

import numpy as np
import pytest
from foldwise.operators.metrics import compute_rsq_partial


def test_rsq_partial_aggregation_does_not_copy_predictions():
    y_true = np.ones(2000)
    y_pred = np.ones((600, 2000))
    tracemalloc.start()
    try:
        assert (compute_rsq_partial(y_true, y_pred)["pp"] == 2000).all()
        assert tracemalloc.get_traced_memory()[1] < y_pred.nbytes / 10
    finally:
        tracemalloc.stop()
