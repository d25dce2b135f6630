"""Tail probability functions that are not built into Spark SQL."""


def chi_square_tail(statistic: str, degrees_of_freedom: str) -> str:
    """Compute the chi-square survival function, P(X > statistic).

    Sums the power series of the lower incomplete gamma function (Abramowitz and Stegun 6.5.29).
    In the far tail, where the series converges slowly, the result is 0 to double precision.
    """
    shape = f"(({degrees_of_freedom}) / 2D)"
    x = f"(({statistic}) / 2D)"
    next_term = f"series.term * {x} / ({shape} + step)"
    series = f"""aggregate(
        sequence(1, int(25 * sqrt({shape})) + 150),
        named_struct('term', 1D, 'total', 1D),
        (series, step) -> named_struct('term', {next_term}, 'total', series.total + {next_term}),
        series -> series.total)"""
    log_factor = f"{shape} * ln({x}) - {x} - {_log_gamma(f'({shape} + 1)')}"
    return f"""CASE
        WHEN {x} <= 0 OR {shape} = 0 AND {x} IS NOT NULL THEN 1D
        WHEN {x} > {shape} + 12 * sqrt({shape}) + 40 THEN 0D
        WHEN {x} > 0 THEN greatest(0D, 1 - exp({log_factor} + ln({series})))
    END"""


def _log_gamma(value: str) -> str:
    """Approximate log-gamma with Stirling's series.

    The series is evaluated at ``value + 8`` for accuracy, then adjusted with the gamma recurrence.
    """
    shifted = f"({value} + 8)"
    rising_factorial = " * ".join(f"({value} + {i})" for i in range(8))
    correction = (
        f"1 / (12 * {shifted}) - pow({shifted}, -3) / 360 + pow({shifted}, -5) / 1260"
    )
    stirling = f"({shifted} - 0.5D) * ln({shifted}) - {shifted} + ln(2 * pi()) / 2 + {correction}"
    return f"({stirling} - ln({rising_factorial}))"
