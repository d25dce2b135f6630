"""Heuristic quality rules whose limits are calibrated on labelled documents, in plain Spark SQL.

Each rule has a baseline limit. A cutoff scales all limits by the same factor, so a single test per
stratum covers all rules, and a few hundred labels are enough for a guarantee. Texts are scanned
once and never shuffled; all later steps use only a few metrics per document.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tabforge.execution import materialize
from tabforge.frames import project_without_pushdown, with_columns, project, summarize
from tabforge.functions.sql import array, literal, quote
from tabforge.llm.risk_control import Guarantee, select_cutoffs
from tabforge.operators.lookup import Lookup

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3

# Cutoff c multiplies the limits by 2 ** (c / LEVELS_PER_DOUBLING), ranging from 0.25x to 16x.
LEVELS_PER_DOUBLING = 4
LEVELS = range(-8, 17)

_SPACE = r"\x20\x09-\x0D"


@dataclass(frozen=True)
class Rule:
    """A SQL ratio over the columns of :func:`measure_texts`, and its baseline upper limit."""

    share: str
    limit: float


DEFAULT_RULES = {
    "symbols": Rule("try_divide(n_symbols, n_words)", 0.1),
    "duplicate_lines": Rule("try_divide(n_dup_lines, n_lines)", 0.3),
    "repeated_words": Rule("try_divide(n_repeat_words, n_words)", 0.3),
    "capitals": Rule("try_divide(n_capitals, word_chars)", 0.2),
    "exclamations": Rule("try_divide(n_exclamations, n_words)", 0.2),
}


def measure_texts(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Compute quality metrics for each document.

    Returns ``doc_id``, ``stratum`` (the given column cast to string) and these counts:

    - ``n_words``: words split on ASCII whitespace. ``word_chars``: their total code points.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_capitals``: uppercase letters. ``n_exclamations``: exclamation marks.
    - ``n_lines``: non-blank lines. ``n_dup_lines``: those that duplicate an earlier line.
    - ``n_repeat_words``: words in a three-word window that occurs more than once.

    ``base_failed`` flags texts with fewer than 50 words, or with over half of them repeated. All
    counts are 0 for null and empty texts. Runs in O(n log n) for a text of n words.
    """
    texts = project(
        docs, ["doc_id"], stratum=f"string({quote(stratum)})", text="nvl(text, '')"
    )
    tokenized = with_columns(
        texts,
        words=f"array_remove(split(text, {literal(f'[{_SPACE}]+')}), '')",
        lines=f"filter(split(text, '\\n'), line -> line RLIKE {literal(f'[^{_SPACE}]')})",
    )
    newly_covered = f"(at, i) -> least({REPEAT_WINDOW}, at - get(repeats, i - 1))"
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": f"regexp_count(text, {literal('[#*$%&|<>]')})",
        "n_capitals": f"regexp_count(text, {literal(r'\p{Lu}')})",
        "n_exclamations": "octet_length(text) - octet_length(replace(text, '!'))",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"aggregate(transform(repeats, {newly_covered}), 0, (n, x) -> n + x)",
    }
    metrics = project_without_pushdown(
        _with_repeat_positions(tokenized),
        ["doc_id", "stratum"],
        **{name: f"bigint({sql})" for name, sql in count_exprs.items()},
    )
    is_repetitive = f"100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return with_columns(
        metrics, base_failed=f"n_words < {MIN_WORDS} OR {is_repetitive}"
    )


def _with_repeat_positions(tokenized: DataFrame) -> DataFrame:
    """Add ``repeats``, the sorted start positions of ``words`` windows that occur more than once.

    Sorting 32-bit hashes, each packed with its position, yields a few candidates. Only those are
    expanded to phrases and sorted again, so hash collisions cannot cause false matches.
    """

    def window_sql(start: str) -> str:
        return ", ".join(
            f"get(words, {start} + {offset})" for offset in range(REPEAT_WINDOW)
        )

    def duplicates_sql(items: str, key: str) -> str:
        current, lag, lead = map(
            key.format, ("x", f"get({items}, i - 1)", f"get({items}, i + 1)")
        )
        return f"filter({items}, (x, i) -> {current} = {lag} OR {current} = {lead})"

    n_windows = f"size(words) - {REPEAT_WINDOW - 1}"
    starts = f"if({n_windows} > 0, sequence(0, {n_windows} - 1), array())"
    pack_hash = f"at -> shiftleft(xxhash64({window_sql('at')}), 32) | at"
    hashed = with_columns(
        tokenized, hashed=f"sort_array(transform({starts}, {pack_hash}))"
    )
    candidates = f"transform({duplicates_sql('hashed', 'shiftright({}, 32)')}, x -> int(x & 2147483647))"
    to_phrase = (
        f"at -> named_struct('phrase', concat_ws(' ', {window_sql('at')}), 'at', at)"
    )
    phrases = with_columns(
        hashed, spelled=f"sort_array(transform({candidates}, {to_phrase}))"
    )
    return with_columns(
        phrases, repeats=f"sort_array({duplicates_sql('spelled', '{}.phrase')}.at)"
    )


@dataclass(frozen=True)
class QualityFilter:
    """A document filter of named rules, with limits calibrated to meet ``guarantee``."""

    rules: Mapping[str, Rule] = field(default_factory=DEFAULT_RULES.copy)
    guarantee: Guarantee = Guarantee()

    def screen(
        self, docs: DataFrame, labels: DataFrame, stratum: str = "lang"
    ) -> DataFrame:
        """Compute metrics, :meth:`calibrate` on labelled documents, then :meth:`judge` every row.

        Duplicate rows are evaluated individually. Extra columns other than the stratum are ignored.
        """
        metrics = materialize(measure_texts(docs, stratum))
        return self.judge(metrics, self.calibrate(metrics, labels))

    def calibrate(self, metrics: DataFrame, labels: DataFrame) -> DataFrame:
        """Return each stratum's cutoff, its supporting statistics and the resulting ``limits``.

        ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Nothing else is fitted on
        the labels, so all are used as the holdout. Ids are deduplicated to their best label and
        worst row; null ids and labels are ignored. Documents that fail the base rules are excluded,
        so the guarantee covers only good documents that pass them. Null is a separate stratum.
        """
        truth = summarize(
            labels.filter("quality IN (0, 1)"), ["doc_id"], is_good="max(quality) = 1"
        )
        worst_level = (
            f"array_max({array(map(_strictest_passing_level, self.rules.values()))})"
        )
        levels = summarize(
            metrics.filter("NOT base_failed"),
            ["doc_id"],
            worst=f"max(named_struct('level', {worst_level}, 'stratum', stratum))",
        )
        holdout = levels.join(truth, "doc_id").select("worst.*", "is_good")
        factor = f"pow(2, cutoff / {LEVELS_PER_DOUBLING})"
        limits = (
            f"{literal(name)}, {literal(rule.limit)} * {factor}"
            for name, rule in self.rules.items()
        )
        cutoffs = select_cutoffs(holdout, LEVELS, self.guarantee)
        return with_columns(cutoffs, limits=f"map({', '.join(limits)})")

    def judge(self, metrics: DataFrame, cutoffs: DataFrame) -> DataFrame:
        """Add ``broken_rules``, ``kept`` and the stratum's ``false_rejection_bound`` to each row.

        A ratio equal to its limit passes. If a stratum has too few labels for any guarantee, only
        the base rules apply and the bound is null.
        """
        join_key = "coalesce(concat('=', stratum), '')"
        by_stratum = Lookup.of(
            project(cutoffs, ["cutoff", "false_rejection_bound"], key=join_key)
        )
        violations = (
            f"if({_strictest_passing_level(rule)} > cutoff, {literal(name)}, NULL)"
            for name, rule in self.rules.items()
        )
        evaluated = project(
            by_stratum.attach(with_columns(metrics, key=join_key), ["key"], ["doc_id"]),
            [*metrics.columns, "false_rejection_bound"],
            broken_rules=f"array_compact({array(violations)})",
        )
        return with_columns(
            evaluated, kept="NOT base_failed AND size(broken_rules) = 0"
        )


def _strictest_passing_level(rule: Rule) -> str:
    """Return SQL for the strictest cutoff at which a document passes ``rule``."""
    raw_level = (
        f"ceil({LEVELS_PER_DOUBLING} * log2(({rule.share}) / {literal(rule.limit)}))"
    )
    return f"least(greatest({raw_level}, {LEVELS[0]}), {LEVELS[-1] + 1})"
