"""The Box-Cox power transform and its inverse."""

from tabforge.functions.cells import finite, is_finite


def boxcox(value: str, power: str) -> str:
    """Apply the Box-Cox transform to a positive x: (x^power - 1) / power, or ln(x) at power 0."""
    return f"if({power} = 0, ln({value}), try_divide(expm1({power} * ln({value})), {power}))"


def inverse_boxcox(value: str, power: str) -> str:
    """Invert :func:`boxcox`, returning null if the value has no finite inverse.

    A null power means that the value was never transformed.
    """
    base = f"({value} * {power} + 1)"
    return finite(f"""CASE
        WHEN NOT {is_finite(value)} THEN NULL
        WHEN {power} IS NULL THEN {value}
        WHEN {power} = 0 THEN exp({value})
        WHEN {is_finite(power)} AND {base} > 0 THEN pow({base}, try_divide(1, {power}))
    END""")
