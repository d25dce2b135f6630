"""Select cutoffs that bound the false rejection rate ("Learn then Test", Angelopoulos et al. 2021).

Every example has an integer severity level, and a cutoff rejects the levels above it. For each
stratum and cutoff, an exact binomial test on the good holdout examples checks that the false
rejection rate is within the limit. Within a stratum the cutoffs are nested, so testing them from
loose to strict is a fixed-sequence test that needs no multiple-testing correction. Across strata
the significance level is split evenly (Bonferroni). The guarantee then holds for any passing cutoff.

All computation runs in SQL over one row per stratum and level.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tabforge.execution import materialize_counted
from tabforge.frames import project_without_pushdown, with_columns, project, summarize
from tabforge.functions.sql import literal

_BISECTIONS = 40


@dataclass(frozen=True)
class Guarantee:
    """A maximum false rejection rate that holds for all strata at the given ``confidence``."""

    max_false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.max_false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "the rate must lie between 0 and 1, the confidence between 0.5 and 1"
            )


def log_binomial_cdf(k: str, n: str, rate: str) -> str:
    """Return SQL for the exact ln P(X <= k) of X ~ Binomial(n, rate), summed in log space."""
    first_term = f"{n} * log1p(-{rate})"
    term = f"(sums.term + ln(({n} - i + 1) / i) + ln({rate}) - log1p(-{rate}))"
    total = f"greatest(sums.total, {term}) + log1p(exp(-abs(sums.total - {term})))"
    return f"""aggregate(
        sequence(0L, {k}),
        named_struct('term', {first_term}, 'total', {first_term}),
        (sums, i) -> if(i = 0, sums, named_struct('term', {term}, 'total', {total})),
        sums -> sums.total)"""


def binomial_upper_bound(k: str, n: str, alpha: str) -> str:
    """Return SQL for the Clopper-Pearson upper bound: the rate where P(X <= k) equals ``alpha``."""
    midpoint = "(low + pow(0.5D, step))"
    return f"""aggregate(
        sequence(1, {_BISECTIONS}),
        0D,
        (low, step) -> if({log_binomial_cdf(k, n, midpoint)} > ln({alpha}), {midpoint}, low),
        low -> low + pow(0.5D, {_BISECTIONS}))"""


def select_cutoffs(
    holdout: DataFrame, levels: range, guarantee: Guarantee
) -> DataFrame:
    """Select a ``cutoff`` per ``stratum`` from rows of ``stratum``, ``level`` and ``is_good``.

    Picks the passing cutoff with the fewest holdout errors. Ties go to the cutoff closest to 0,
    then to the looser one. Strata with no passing cutoff are omitted. The result also includes the
    test statistics: ``n_good``, ``n_bad``, ``good_rejected``, ``bad_rejected``, ``p_value`` and
    ``false_rejection_bound``.
    """
    counts = summarize(
        holdout,
        ["stratum", "level"],
        good="count_if(is_good)",
        bad="count_if(NOT is_good)",
    )
    strata, n_strata = materialize_counted(
        summarize(
            counts,
            ["stratum"],
            n_good="sum(good)",
            n_bad="sum(bad)",
            by_level="collect_list(struct(level, good, bad))",
        )
    )
    alpha = literal((1 - guarantee.confidence) / max(n_strata, 1))
    rate = literal(guarantee.max_false_rejection)

    count_template = (
        "aggregate(by_level, 0L, (n, x) -> n + if(x.level > cutoff, x.{}, 0))"
    )
    rejected_exprs = {
        f"{kind}_rejected": count_template.format(kind) for kind in ("good", "bad")
    }
    cutoff_grid = with_columns(
        strata, cutoff=f"explode(sequence({levels[0]}, {levels[-1]}))"
    )
    candidates = project_without_pushdown(
        cutoff_grid, ["stratum", "cutoff", "n_good", "n_bad"], **rejected_exprs
    )
    test_results = project_without_pushdown(
        candidates.filter(f"good_rejected < {rate} * n_good"),
        candidates.columns,
        p_value=f"exp({log_binomial_cdf('good_rejected', 'n_good', rate)})",
    )
    result_columns = ", ".join(
        name for name in test_results.columns if name != "stratum"
    )
    sort_key = "good_rejected - bad_rejected, abs(cutoff), -cutoff"
    best_cutoffs = summarize(
        test_results.filter(f"p_value <= {alpha}"),
        ["stratum"],
        best=f"min_by(struct({result_columns}), struct({sort_key}))",
    ).select("stratum", "best.*")
    upper_bound = binomial_upper_bound("good_rejected", "n_good", alpha)
    return project(
        best_cutoffs, best_cutoffs.columns, false_rejection_bound=upper_bound
    )
