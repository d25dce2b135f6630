"""Compression-based language identification: predict the language with the shortest code length.

Spark counts byte n-grams by language, a static context tree is built for each language, and every
text is scored against all trees. Texts are encoded as lowercase UTF-8. Each run of ASCII digits,
punctuation and whitespace is collapsed to one space, since it says nothing about the language.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.frames import summarize
from tabforge.llm.arrays import byte_view, offsets_to_parent_indices, to_struct_array
from tabforge.llm.documents import (
    bounded_sample,
    expand_struct,
    make_text_udf,
    text_slices,
)
from tabforge.llm.ppm import ContextTree
from tabforge.sources.storage import Folder

UNDETERMINED = "und"
MAX_ORDER = 6

_SPACE = ord(" ")
_CODED_BYTE = np.array(
    [b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256)], np.uint8
)
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, code_bits double, bits_per_byte double"
)


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings for language identification.

    Contexts of up to ``order`` bytes are learned from at most ``sample_bytes`` of whole documents
    per language. Only the ``max_ngrams`` most frequent n-grams across all languages are kept, which
    limits the size of the model sent to tasks. Rarer n-grams are encoded through an escape.
    """

    order: int = 3
    sample_bytes: int = 32 << 20
    max_ngrams: int = 2_000_000

    def __post_init__(self) -> None:
        if not 0 <= self.order <= MAX_ORDER:
            raise ValueError(f"the order must be from 0 to {MAX_ORDER}")


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier: counts ``n`` by ``lang`` and ``gram``, for ``order``-byte contexts."""

    counts: pa.Table
    order: int

    @classmethod
    def train(
        cls, docs: DataFrame, settings: LanguageSettings = LanguageSettings()
    ) -> "LanguageIdentifier":
        """Train on the ``text`` and ``lang`` columns, ignoring rows where either is null."""

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for lang in batch["lang"].unique():
                    lang_texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                    for _, texts in text_slices(lang_texts):
                        grams, n = np.unique(
                            _ngrams(texts, settings.order)[0], return_counts=True
                        )
                        langs = pa.repeat(lang, len(grams))
                        yield pa.record_batch({"lang": langs, "gram": grams, "n": n})

        labelled = docs.select("doc_id", "text", "lang")
        sample = bounded_sample(labelled, "lang", settings.sample_bytes)
        partial_counts = sample.mapInArrow(
            count_ngrams, "lang string, gram bigint, n bigint"
        )
        counts = summarize(partial_counts, ["lang", "gram"], n="sum(n)")
        top_grams = (
            counts.orderBy(F.desc("n"), "lang", "gram")
            .limit(settings.max_ngrams)
            .toArrow()
        )
        return cls(top_grams, settings.order)

    @classmethod
    def load(cls, folder: Folder) -> "LanguageIdentifier":
        """Load an identifier written by :meth:`save`."""
        order = folder.require_json("languages")["order"]
        return cls((folder / "counts").read_table().toArrow(), order)

    def save(self, folder: Folder) -> None:
        """Save the model so that it can be applied to unlabelled corpora."""
        (folder / "counts").write_table(folder.spark.createDataFrame(self.counts))
        folder.write_json(
            "languages", {"order": self.order, "languages": list(self.trees)}
        )

    @cached_property
    def trees(self) -> dict[str, ContextTree]:
        """The context tree of each language, in alphabetical order."""
        return {
            lang: ContextTree.of(
                rows["gram"].to_numpy(), rows["n"].to_numpy(), self.order
            )
            for lang, rows in self.counts.to_pandas().groupby("lang")
        }

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict the language of each document.

        Returns ``doc_id``, ``lang_pred``, its posterior probability ``score`` under equal priors,
        and the full text's ``code_bits`` and ``bits_per_byte`` in that language.

        Ties are broken alphabetically. Texts that are null or have no letters get ``und``, score 0
        and null bit counts, as do all texts if the model has no languages. Predictions depend only
        on the text. No shuffle is needed, so streaming DataFrames are supported.
        """
        return docs.select("doc_id", expand_struct(self._verdict()))

    def keep_identified(
        self, docs: DataFrame, min_score: float = 0.5, max_bits_per_byte: float = 8.0
    ) -> DataFrame:
        """Filter to documents in a known language, leaving all columns unchanged.

        A text is dropped if it has no letters, if no language reaches ``min_score``, or if even the
        best model exceeds ``max_bits_per_byte`` (by default the uncompressed size), as happens for
        an unseen script. If the model has no languages, only texts without letters are dropped.
        """
        if not self.trees:
            return docs.where(F.col("text").rlike(r"\p{L}"))
        prediction = self._verdict()
        return docs.where(
            (prediction["score"] >= min_score)
            & (prediction["bits_per_byte"] <= max_bits_per_byte)
        )

    def _verdict(self) -> Column:
        if not self.trees:
            unknown = F.struct(
                F.lit(UNDETERMINED), F.lit(0.0), F.lit(None), F.lit(None)
            )
            return unknown.cast(f"struct<{_PREDICTION_SCHEMA}>")
        return make_text_udf(
            partial(_predict_languages, trees=self.trees, order=self.order),
            _PREDICTION_SCHEMA,
        )("text")


def _predict_languages(
    texts: pa.Array, trees: Mapping[str, ContextTree], order: int
) -> pa.Array:
    """Predict the language of each text, scoring each distinct n-gram once per language."""
    grams, text_indices = _ngrams(texts, order)
    inverse, distinct_grams = pd.factorize(grams, sort=True, size_hint=1 << 16)
    code_lengths = (
        tree.code_lengths(distinct_grams)[inverse] for tree in trees.values()
    )
    bits = np.array(
        [np.bincount(text_indices, x, len(texts)) for x in code_lengths], float
    )
    min_bits = bits.min(axis=0)
    n_bytes = np.maximum(np.bincount(text_indices, minlength=len(texts)), 1)
    is_unknown = ~pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    langs = pa.array([UNDETERMINED, *trees])
    return to_struct_array(
        lang_pred=langs.take(np.where(is_unknown, 0, 1 + bits.argmin(axis=0))),
        score=np.where(is_unknown, 0, 1 / np.exp2(min_bits - bits).sum(axis=0)),
        code_bits=pa.array(min_bits, mask=is_unknown),
        bits_per_byte=pa.array(min_bits / n_bytes, mask=is_unknown),
    )


def _ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-gram ending at each normalized byte, and the index of its text.

    Each text is left-padded with spaces to provide its initial context.
    """
    data, offsets = byte_view(pc.utf8_lower(texts))
    data = _CODED_BYTE.take(data)
    is_letter = data != _SPACE
    follows_letter = np.concatenate([[False], is_letter])
    follows_letter[offsets] = False
    is_coded = is_letter | follows_letter[:-1]
    text_indices = offsets_to_parent_indices(offsets)[is_coded]
    positions = np.arange(len(text_indices)) + order * text_indices
    padded = np.full(len(text_indices) + order * len(texts), _SPACE, np.uint8)
    padded[order:][positions] = data[is_coded]
    grams = np.zeros(len(padded) - order, np.int64)
    for offset in range(order + 1):
        grams <<= 8
        grams |= padded[offset : offset + len(grams)]
    return grams[positions], text_indices
