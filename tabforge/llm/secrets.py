"""Detect credentials with regex patterns and a characters-per-token heuristic.

A BPE vocabulary encodes words, names and code at three or more characters per token. It has no
merges for a random key, which averages well under two. Digests and generated identifiers are
equally random but harmless, so they are excluded before that check.

The scan is a projection, so it needs no shuffle and also works on streaming DataFrames.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.documents import unique_column_name, make_text_udf
from tabforge.llm.vocabularies import load_ranks

# Patterns that count as secrets regardless of tokenization, as (regex, capture group, minimum
# group length). Spans with the same start offset are listed in this order.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
RANDOM = "random"

# Random but public: UUIDs, MD5 to SHA-512 in hex, integrity hashes, IPFS addresses and ULIDs.
KNOWN_IDENTIFIERS = (
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    *(rf"(?:0x)?[0-9a-fA-F]{{{digits}}}" for digits in (32, 40, 56, 64, 96, 128)),
    r"sha(?:1|256|384|512)-[A-Za-z0-9+/]{27,86}",
    r"Qm[1-9A-HJ-NP-Za-km-z]{44}",
    r"[0-7][0-9A-HJKMNP-TV-Z]{25}",
)
_KNOWN_IDENTIFIER_PATTERN = re.compile(
    rf"(?<![A-Za-z0-9])(?:{'|'.join(KNOWN_IDENTIFIERS)})(?![A-Za-z0-9])"
)
_NAME_PART = re.compile(r"(?:[A-Z]?[a-z]{0,30}|[A-Z]{1,31})[0-9]*")
_SEPARATORS = re.compile(r"[+/_=-]+")
_WORD = re.compile(r"[a-z]{2,}")
_MEASURE_BATCH_SIZE = 512

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_FINDINGS_TYPE = pa.struct({"spans": pa.list_(_SPAN_TYPE), "redacted": pa.string()})
_FINDINGS_SCHEMA = (
    "spans array<struct<kind string, start bigint, end bigint>>, redacted string"
)


class Span(NamedTuple):
    """The kind and code point offsets of a full match. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretScanner:
    """Detects and redacts secrets using the tiktoken rank file at ``vocabulary``.

    A candidate is a run of at least ``min_length`` base64 characters, excluding known identifiers.
    It is flagged as random if it has fewer than ``max_chars_per_token`` characters per token.
    Candidates that look like a path or variable name are measured on their lowercased words,
    because separators, numbers, initials and capitals add tokens to real names too. If those words
    total less than half of ``min_length``, the candidate is treated as a number or date.
    Candidates already covered by ``SECRET_PATTERNS`` matches are not reported again.
    """

    vocabulary: str
    min_length: int = 20
    max_chars_per_token: float = 2.0
    placeholder: str = "[REDACTED]"

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, secret ``spans`` and ``redacted`` text.

        Spans are ordered by start and kind. Null and empty texts have no spans and are unchanged.
        Spans of different kinds may overlap, in which case they share one placeholder. Duplicate
        rows are each scanned, long texts are not truncated, and other columns are ignored.
        """
        scanned = docs.select(
            "doc_id", "text", self._findings(docs.sparkSession).alias("found")
        )
        return scanned.select(
            "doc_id",
            "found.spans",
            F.coalesce("found.redacted", "text").alias("redacted"),
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Redact secrets, keeping all rows and columns and updating ``n_chars`` of changed rows."""
        redacted_col = unique_column_name(docs, "redacted")
        updates = {"text": F.coalesce(redacted_col, "text")}
        if "n_chars" in docs.columns:
            length = F.length(redacted_col).cast(docs.schema["n_chars"].dataType)
            updates["n_chars"] = F.coalesce(length, "n_chars")
        scanned = docs.withColumn(
            redacted_col, self._findings(docs.sparkSession)["redacted"]
        )
        return scanned.withColumns(updates).drop(redacted_col)

    def _findings(self, spark: SparkSession) -> Column:
        """Return a struct column of the spans in ``text`` and its redaction (null if no spans)."""
        encoding = spark.sparkContext.broadcast(load_ranks(self.vocabulary))

        def find_secrets(texts: pa.Array) -> pa.Array:
            spans_by_text = self._spans(texts, encoding.value)
            rows = [
                (spans, self._without(text.as_py(), spans) if spans else None)
                for text, spans in zip(texts, spans_by_text)
            ]
            return pa.array(rows, _FINDINGS_TYPE)

        return make_text_udf(find_secrets, _FINDINGS_SCHEMA)("text")

    def _spans(self, texts: pa.Array, encoding: tiktoken.Encoding) -> list[list[Span]]:
        spans_by_text = [[] for _ in range(len(texts))]
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items():
            for index, _, matches in _find_matches(texts, pattern):
                valid_matches = (
                    match for match in matches if len(match[group]) >= min_length
                )
                spans_by_text[index] += [
                    Span(kind, *match.span()) for match in valid_matches
                ]
        candidate_pattern = rf"[A-Za-z0-9+/_-]{{{self.min_length},}}={{0,2}}"
        for index, text, matches in _find_matches(texts, candidate_pattern):
            reported = np.zeros(len(text), bool)
            for span in spans_by_text[index]:
                reported[span.start : span.end] = True
            spans_by_text[index] += [
                Span(RANDOM, *match.span())
                for match in matches
                if self._is_random(match[0], encoding)
                and not reported[slice(*match.span())].all()
            ]
        return [sorted(spans, key=lambda span: span.start) for spans in spans_by_text]

    def _is_random(self, candidate: str, encoding: tiktoken.Encoding) -> bool:
        remainder = _KNOWN_IDENTIFIER_PATTERN.sub("", candidate)
        if len(remainder) < self.min_length:
            return False
        if all(map(_NAME_PART.fullmatch, _SEPARATORS.split(remainder))):
            chunks = _WORD.findall(remainder.lower())
        else:
            starts = range(0, len(remainder), _MEASURE_BATCH_SIZE)
            chunks = [
                remainder[start : start + _MEASURE_BATCH_SIZE] for start in starts
            ]
        n_tokens = sum(len(encoding.encode_ordinary(chunk)) for chunk in chunks)
        return (
            self.min_length / 2
            <= sum(map(len, chunks))
            < self.max_chars_per_token * n_tokens
        )

    def _without(self, text: str, spans: list[Span]) -> str:
        segments = [text[: spans[0].start]]
        position = spans[0].end
        for span in spans[1:]:
            if span.start >= position:
                segments.append(text[position : span.start])
            position = max(position, span.end)
        return self.placeholder.join([*segments, text[position:]])


def _find_matches(
    texts: pa.Array, pattern: str
) -> Iterator[tuple[int, str, Iterator[re.Match]]]:
    """Yield (index, text, matches) for each matching text, prefiltered by Arrow's regex engine."""
    compiled = re.compile(pattern, re.ASCII)
    for index in pc.indices_nonzero(
        pc.match_substring_regex(texts, pattern)
    ).to_pylist():
        text = texts[index].as_py()
        yield index, text, compiled.finditer(text)
