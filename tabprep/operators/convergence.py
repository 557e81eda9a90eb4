"""Warnings for iterative fits that fail to converge."""

import warnings


class ConvergenceWarning(UserWarning):
    """A fit reached its iteration limit before converging. The result of the last iteration is returned."""


def warn_unconverged(algorithm: str, n_iterations: int) -> None:
    """Issue a :class:`ConvergenceWarning`."""
    warnings.warn(
        f"{algorithm} had not converged after {n_iterations} steps",
        ConvergenceWarning,
        stacklevel=2,
    )
