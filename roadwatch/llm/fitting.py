"""Gradient descent optimiser for the small models in this package."""

import numpy as np

Weights = dict[str, np.ndarray]


class Adam:
    """Adam optimiser (Kingma and Ba). Updates the given weight arrays in place."""

    def __init__(self, weights: Weights, beta1: float = 0.9, beta2: float = 0.99):
        self.weights = weights
        self.momentum = beta1
        self.memory = beta2
        self.steps = 0
        self.means = {name: np.zeros_like(values) for name, values in weights.items()}
        self.squares = {name: np.zeros_like(values) for name, values in weights.items()}

    def step(self, gradients: Weights, rate: float, eps: float = 1e-8) -> None:
        """Update each weight by up to about `rate`, or less if its gradient stays below `eps`."""
        self.steps += 1
        rate *= (1 - self.memory**self.steps) ** 0.5 / (1 - self.momentum**self.steps)
        for name, gradient in gradients.items():
            first_moment = self.means[name]
            second_moment = self.squares[name]
            first_moment += (1 - self.momentum) * (gradient - first_moment)
            second_moment += (1 - self.memory) * (gradient * gradient - second_moment)
            self.weights[name] -= rate * first_moment / (np.sqrt(second_moment) + eps)
