"""Synthetic text and the edge-case rows that every operator must handle."""

import random

from tabforge.frames import create_local_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Names that operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "key key_ score fingerprint label lot found redacted words spans kept ids n Rank"
)

_SYLLABLES = {
    "en": "th he in er an re on at ing wh".split(),
    "de": "sch ein ung keit ü ß ber lich ge zu".split(),
    "fr": "eau ou é ment que le oi aux è ç".split(),
}


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(seed)
    return "".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
        for _ in range(n_words)
    ).strip()


EDGE_CASE_ROWS = [
    (901, None, "en", "web"),
    (902, "", None, None),
    (903, " \t\n\x0b\x0c\r ", "en", "web"),
    (904, "12 345 ... !!", "de", None),
    (905, "Word", None, "web"),
    (906, "ΟΔΟΣ İı Ǆ é 😀 漢字 \x00 \x1c\x85 it's ½", "en", "web"),
    (907, generate_text(907, 40_000), "en", "books"),
    (908, generate_text(908, 120), "en", "web"),
    (908, generate_text(908, 120), "en", "web"),
    (909, generate_text(1909, 90), "en", "web"),
    (909, generate_text(2909, 90, "fr"), "fr", "web"),
    (None, generate_text(910, 80), "en", "web"),
    (None, generate_text(911, 80, "de"), "de", "web"),
    (None, None, None, None),
]


def create_documents_df(spark, rows, n_partitions: int = 2):
    """Create a DataFrame from texts (ids start at 0) or ``(id, text[, lang[, source]])`` tuples."""
    tuples = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    with_defaults = [(*row, *("en", "web")[len(row) - 2 :]) for row in tuples]
    with_lengths = [
        (*row, None if row[1] is None else len(row[1])) for row in with_defaults
    ]
    return create_local_df(spark, with_lengths, SCHEMA).coalesce(n_partitions)


def with_conflicting_columns(df):
    """Add string columns whose names collide with those the operators use."""
    return df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMN_NAMES.split())
    )


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
