"""Fit the Box-Cox power parameter by maximum likelihood (Box and Cox, 1964).

The log-likelihood is concave in the power. Each pass over the distinct values evaluates a grid of
powers for every group. The grid is shifted or narrowed until polynomial interpolation can locate
the maximum, which usually takes one to three passes.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.polynomial import Chebyshev
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.errors import TabforgeError
from tabforge.execution import collect_summary, materialize
from tabforge.frames import with_columns, create_local_df, project, summarize
from tabforge.functions.cells import finite
from tabforge.functions.power import boxcox, inverse_boxcox
from tabforge.functions.sql import double, quote

# Added to the shift so that the smallest value is strictly positive.
SHIFT_MARGIN = 1e-6
MAX_GROUPS = 5_000

_GRID = -np.cos(np.linspace(0.0, np.pi, 20))
_FINAL_WIDTH = 4.0
_MAX_PASSES = 60


@dataclass(frozen=True)
class BoxCox:
    """A fitted Box-Cox transform. ``power`` is None if there are fewer than two distinct values."""

    n_values: int
    shift: float | None
    power: float | None

    def transform(self, expr: str) -> str:
        """Return SQL that applies the shift and the Box-Cox transform to ``expr``."""
        return boxcox(f"({expr} + {double(self.shift)})", double(self.power))

    def invert(self, expr: str) -> str:
        """Return SQL that inverts the transform and the shift, restoring the original scale."""
        return f"({inverse_boxcox(expr, double(self.power))} - {double(self.shift)})"


def fit_boxcox(df: DataFrame, column: str) -> BoxCox:
    """Fit the transform to a column's finite values."""
    return fit_boxcox_by(df, column, ()).get((), BoxCox(0, None, None))


def fit_boxcox_by(
    df: DataFrame, column: str, group_cols: Sequence[str]
) -> dict[tuple, BoxCox]:
    """Fit one transform per group, sharing each pass over the data between all groups."""
    values_df = project(df, group_cols, value=finite(f"double({quote(column)})"))
    counts_df = summarize(values_df, [*group_cols, "value"], n="count(*)")
    group_id_expr = f"to_json(struct({', '.join(map(quote, group_cols))}))"
    counts_df = materialize(with_columns(counts_df, group_id=group_id_expr))
    stats_df = summarize(
        counts_df,
        ["group_id", *group_cols],
        n_values="sum(if(value IS NULL, 0, n))",
        low="min(value)",
        high="max(value)",
        mean="sum(n * value) / sum(n) FILTER (WHERE value IS NOT NULL)",
    )
    groups = collect_summary(stats_df, "groups", MAX_GROUPS)
    brackets = {
        g.group_id: _SearchBracket(g.low, g.high, g.mean) for g in groups if g.n_values
    }

    for _ in range(_MAX_PASSES):
        unconverged = {
            key: bracket for key, bracket in brackets.items() if bracket.is_open
        }
        if not unconverged:
            break
        for key, log_likelihoods in _grid_log_likelihoods(
            counts_df, unconverged
        ).items():
            unconverged[key].advance(log_likelihoods)
    else:
        raise TabforgeError(f"the Box-Cox likelihood of {column} has no peak")

    def build_transform(group) -> BoxCox:
        bracket = brackets.get(group.group_id)
        return BoxCox(
            group.n_values, bracket and bracket.shift, bracket and bracket.power
        )

    return {
        tuple(group[name] for name in group_cols): build_transform(group)
        for group in groups
    }


class _SearchBracket:
    """The search interval for one group's maximum-likelihood power.

    Bounds are stored as the power times the range of the log values. On this scale every
    likelihood is equally smooth, regardless of the spread of the values.
    """

    def __init__(self, low: float, high: float, mean: float) -> None:
        self.shift = max(0.0, -low) + SHIFT_MARGIN
        # A very large shift loses the margin to rounding, so clamp to keep the minimum positive.
        logs = [
            math.log(max(value + self.shift, SHIFT_MARGIN / 2))
            for value in (low, high, mean)
        ]
        self.low, self.high, self.centre = logs
        self.left = -_FINAL_WIDTH / 2
        self.right = _FINAL_WIDTH / 2
        self.may_go_left = self.may_go_right = True
        self.power = None

    @property
    def is_open(self) -> bool:
        return self.power is None and self.high > self.low

    @property
    def nodes(self) -> np.ndarray:
        return self.left + (self.right - self.left) * (_GRID + 1) / 2

    def grid(self) -> list[tuple[float, float, float]]:
        """Return the power, anchor and centering value for each grid node.

        The anchor is the log value that is subtracted to keep exponents non-positive.
        """
        powers = self.nodes / (self.high - self.low)
        anchors = np.where(powers > 0, self.high, self.low)
        centres = np.expm1(powers * (self.centre - anchors)) / powers
        return list(zip(powers.tolist(), anchors.tolist(), centres.tolist()))

    def advance(self, log_likelihoods: np.ndarray) -> None:
        nodes, width = self.nodes, self.right - self.left
        best_idx = int(np.argmax(log_likelihoods))
        last_idx = len(nodes) - 1
        if best_idx == 0 and self.may_go_left:
            self.left, self.right, self.may_go_right = (
                nodes[0] - 5 * width,
                nodes[1],
                False,
            )
        elif best_idx == last_idx and self.may_go_right:
            self.left, self.right, self.may_go_left = (
                nodes[-2],
                nodes[-1] + 5 * width,
                False,
            )
        elif width > max(_FINAL_WIDTH, abs(nodes[best_idx]) / 8):
            self.left, self.right = (
                nodes[max(best_idx - 1, 0)],
                nodes[min(best_idx + 1, last_idx)],
            )
            self.may_go_left = self.may_go_right = False
        else:
            polynomial = Chebyshev.fit(
                nodes, log_likelihoods - log_likelihoods[best_idx], last_idx
            )
            critical_points = np.clip(
                polynomial.deriv().roots().real, self.left, self.right
            )
            optimum = max([nodes[best_idx], *critical_points], key=polynomial)
            self.power = float(optimum / (self.high - self.low))


def _grid_log_likelihoods(
    counts_df: DataFrame, brackets: dict[str, _SearchBracket]
) -> dict[str, np.ndarray]:
    """Compute the mean log-likelihood, up to a constant, at every grid node of every bracket."""
    nodes = [
        (key, *node) for key, bracket in brackets.items() for node in bracket.grid()
    ]
    shifts = [(key, bracket.shift) for key, bracket in brackets.items()]
    spark = counts_df.sparkSession
    shifts = create_local_df(spark, shifts, "group_id string, shift double")
    grid_df = create_local_df(
        spark, nodes, "group_id string, power double, anchor double, centre double"
    )

    values_df = counts_df.filter("value IS NOT NULL").join(
        F.broadcast(shifts), "group_id"
    )
    log_df = with_columns(
        values_df, log_value=f"ln(greatest(value + shift, {double(SHIFT_MARGIN / 2)}))"
    )
    transformed_df = with_columns(
        log_df.join(F.broadcast(grid_df), "group_id"),
        offset="log_value - anchor",
        mapped="expm1(power * (log_value - anchor)) / power - centre",
    )
    variance = "sum(n * mapped * mapped) / sum(n) - pow(sum(n * mapped) / sum(n), 2)"
    likelihood = f"power * sum(n * offset) / sum(n) - ln({variance}) / 2"
    likelihood_df = summarize(
        transformed_df,
        ["group_id", "power"],
        likelihood=f"coalesce({likelihood}, double('-inf'))",
    )
    curves_by_group = {key: [] for key in brackets}
    for row in sorted(collect_summary(likelihood_df, "grid nodes", len(nodes))):
        curves_by_group[row.group_id].append(row.likelihood)
    return {key: np.array(curve) for key, curve in curves_by_group.items()}
