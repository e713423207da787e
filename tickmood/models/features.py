"""Forecasting features derived from a price window ``x``.

Consecutive prices are nearly equal, so models predict the next step (first difference) from the steps
within the window. This keeps fits well conditioned and generalizes to unseen price levels.

Features are SQL strings over individual array elements. Unlike array lambdas, they support code generation,
and they are built in one call rather than hundreds of column operations.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tickmood.functions.numbers import element_terms
from tickmood.operators.series import WINDOW_SIZE
from tickmood.workspace import register_module_by_value

register_module_by_value(__name__)

WINDOW_VALUES = element_terms("x", WINDOW_SIZE)
# The window's latest value, which is also the naive forecast.
LAST_VALUE = WINDOW_VALUES[-1]
NEXT_STEP = f"(y - {LAST_VALUE})"
STEPS = [
    f"({later} - {earlier})" for earlier, later in zip(WINDOW_VALUES, WINDOW_VALUES[1:])
]
VOLATILITY = (
    f"sqrt(({' + '.join(f'{step} * {step}' for step in STEPS)}) / {len(STEPS)})"
)
# The steps, the last value centered on the scaled range, and a constant span all linear functions of the window.
LINEAR_BASIS = [*STEPS, f"({LAST_VALUE} - 0.5D)", "1D"]


def relative(term: str) -> str:
    """Return SQL that normalizes ``term`` by the row's ``volatility``, giving 0 for a constant window."""
    return f"coalesce(try_divide({term}, volatility), 0D)"


# The last two steps, soft-clipped at the row's volatility so that models can weight jumps differently from drift.
NONLINEAR_TERMS = [f"(volatility * tanh({relative(step)}))" for step in STEPS[-2:]]


def as_window_model(coefficients: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert next-step coefficients on ``LINEAR_BASIS`` (last axis) to weights on ``x`` and an intercept."""
    step_coefs = coefficients[..., :-2]
    level_coef = coefficients[..., -2]
    constant = coefficients[..., -1]
    weights = -np.diff(step_coefs, prepend=0, append=0)
    weights[..., -1] += level_coef + 1
    return weights, constant - 0.5 * level_coef


def as_array(terms: Sequence[str]) -> str:
    """Combine the terms into a SQL array expression."""
    return f"array({', '.join(terms)})"
