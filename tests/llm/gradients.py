"""Numerical gradient checking for manually implemented backpropagation."""

import numpy as np


def assert_gradients_match(loss_and_gradients, weights, *batch) -> None:
    """Assert that the analytic gradients match central finite differences of the loss, in double precision."""
    weights = {name: values.astype(np.float64) for name, values in weights.items()}
    _, gradients = loss_and_gradients(weights, *batch)
    for name, values in weights.items():
        for index in np.ndindex(values.shape):
            perturbation = np.zeros_like(values)
            perturbation[index] = 1e-6
            loss_plus, loss_minus = (
                loss_and_gradients({**weights, name: values + delta}, *batch)[0]
                for delta in (perturbation, -perturbation)
            )
            np.testing.assert_allclose(
                gradients[name][index],
                (loss_plus - loss_minus) / 2e-6,
                1e-4,
                1e-7,
                err_msg=name,
            )
