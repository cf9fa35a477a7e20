"""Finite-difference gradient checks for backpropagation."""

import numpy as np
import pytest


def assert_gradients_match(weights, gradients, loss_fn, step):
    """Assert that the directional derivative of the loss along each gradient equals its norm."""
    assert gradients.keys() == weights.keys()
    for name, gradient in gradients.items():
        norm = np.linalg.norm(gradient)
        original = weights[name].copy()
        losses = []
        for sign in (1, -1, 0):
            weights[name][...] = original + sign * step * gradient / norm
            losses.append(loss_fn())
        assert (losses[0] - losses[1]) / (2 * step) == pytest.approx(
            norm, rel=0.02
        ), name
