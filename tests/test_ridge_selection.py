"""Choice of ridge inputs and penalty, against plain least squares."""

import numpy as np
import pytest
from aerocast.operators import ridge_selection


def least_squares_mae(x, y, penalty, folds=5):
    """The same score from an augmented least-squares problem instead of normal equations."""
    size, errors = len(y) // (folds + 1), []
    for k in range(1, folds + 1):
        cut = len(y) - (folds + 1 - k) * size
        spread = x[:cut].std(axis=0)
        spread = np.where(spread < 1e-9, 1.0, spread)
        z = (x - x[:cut].mean(axis=0)) / spread
        rows = np.vstack([z[:cut], np.sqrt(penalty) * np.eye(x.shape[1])])
        weights = np.linalg.lstsq(rows, np.concatenate([y[:cut] - y[:cut].mean(), np.zeros(x.shape[1])]), rcond=None)[0]
        errors.append(np.abs(y[cut:cut + size] - y[:cut].mean() - z[cut:cut + size] @ weights).mean())
    return np.mean(errors)


def test_scores_equal_least_squares_with_a_constant_column():
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.normal(size=(70, 3)), np.full(70, 12.3)])
    y = x[:, 0] * 2 - x[:, 1] + rng.normal(size=70)
    got = ridge_selection.cross_validated_mae(x, y, [0.1, 10.0])
    assert got == pytest.approx([least_squares_mae(x, y, 0.1), least_squares_mae(x, y, 10.0)])
    assert np.isnan(ridge_selection.cross_validated_mae(x[:5], y[:5], [1.0])).all()
