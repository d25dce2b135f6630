"""Variance inflation factors (VIFs). Every pruning step reuses the same precomputed moments."""

import math
from dataclasses import dataclass

import numpy as np

from tabforge.operators.moments import Moments, eigendecompose, scale_to_unit_diagonal

# A VIF above this is indistinguishable from exact linear dependence in double precision.
EXACT_DEPENDENCE_VIF = 1e12
_NULL_SPACE_LOADING = 1e-14
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PrunedFeature:
    """A feature's VIF when it was dropped at ``drop_step``, or its final VIF if it was kept."""

    name: str
    drop_step: int | None
    vif: float | None


def variance_inflation_factors(
    moments: Moments, centered: bool = False
) -> dict[str, float | None]:
    """Compute each column's VIF, 1 / (1 - R^2), from regressing it on the other columns.

    By default the regressions have no intercept, so columns with large means appear collinear. The
    VIF is None for a column with no variation and infinite for a linear combination of the others.
    """
    gram = moments.covariance
    if not centered:
        gram = gram + np.outer(moments.mean, moments.mean)
    nonzero = np.flatnonzero(np.diag(gram) > 0)
    eigvals, eigvecs, null_space = eigendecompose(
        scale_to_unit_diagonal(gram[np.ix_(nonzero, nonzero)])
    )
    vifs = np.maximum((eigvecs**2 / eigvals).sum(axis=1), 1.0)
    is_dependent = (null_space**2).sum(axis=1) > _NULL_SPACE_LOADING
    vifs[is_dependent | (vifs > EXACT_DEPENDENCE_VIF)] = math.inf
    vif_by_index = dict(zip(nonzero.tolist(), vifs.tolist()))
    return {name: vif_by_index.get(index) for index, name in enumerate(moments.columns)}


def prune_collinear(
    moments: Moments, threshold: float, centered: bool = False
) -> list[PrunedFeature]:
    """Repeatedly drop the highest-VIF column (first on ties) until none exceeds ``threshold``."""
    remaining, dropped = list(moments.columns), {}
    while True:
        vifs = variance_inflation_factors(moments.of(remaining), centered)
        valid_vifs = {name: vif for name, vif in vifs.items() if vif is not None}
        max_vif = max(valid_vifs.values(), default=-math.inf)
        if len(remaining) < 2 or max_vif <= threshold:
            break
        to_drop = next(
            name
            for name, vif in valid_vifs.items()
            if vif >= max_vif * (1 - _TIE_TOLERANCE)
        )
        dropped[to_drop] = PrunedFeature(to_drop, len(dropped) + 1, vifs[to_drop])
        remaining.remove(to_drop)
    retained = {name: PrunedFeature(name, None, vif) for name, vif in vifs.items()}
    return [(retained | dropped)[name] for name in moments.columns]
