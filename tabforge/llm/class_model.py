"""A class-based bigram language model (Brown et al. 1992) for perplexity scoring.

    P(word | previous word) = P(class | previous class) * P(word | class)

Texts are split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended. Every
word is counted and assigned a class. Words seen at least ``min_count`` times are clustered
individually. Rare words have too little context for that, so they are pooled by suffix hash.

The vocabulary stays distributed. Only a bounded number of the most frequent words are broadcast,
since they would be hot keys in a join. The rest are joined, and adaptive query execution handles
the skew if a word is common only in the texts being scored.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.execution import collect_summary, materialize
from tabforge.frames import with_columns, project, summarize
from tabforge.functions.sql import literal, literal_at
from tabforge.llm.arrays import (
    byte_view,
    group_into_lists,
    lengths_to_offsets,
    to_struct_array,
)
from tabforge.llm.bigrams import Bigrams
from tabforge.llm.documents import expand_struct, make_text_udf, text_slices
from tabforge.llm.exchange import BOUNDARY, cluster
from tabforge.llm.words import (
    MAX_FREQUENT_WORD_BYTES,
    count_words,
    most_frequent,
    split_words,
)
from tabforge.sources.storage import Folder

SUFFIX_BYTES = 3
_SLICE_BYTES = 4 << 20
_SCALAR_FIELDS = ("n_texts", "n_tokens", "n_types", "min_count", "smoothing")
_ARRAY_FIELDS = ("classes", "transitions", "class_mass")
_PARTIAL_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, unigram_sum double, score double, other_words array<string>"


@dataclass(frozen=True)
class ClassModelSettings:
    """Training settings for :class:`ClassModel`.

    Words seen at least ``min_count`` times are clustered individually, and the rest are hashed into
    ``n_pools`` pools. ``smoothing`` is added to every transition and emission count.
    ``broadcast_words`` affects only performance, not scores.
    """

    n_classes: int = 64
    min_count: int = 30
    n_pools: int = 512
    max_sweeps: int = 3
    smoothing: float = 1.0
    broadcast_words: int = 1 << 19

    def __post_init__(self) -> None:
        if self.n_classes < 2 or self.n_pools < 1 or self.smoothing <= 0:
            raise ValueError(
                "a class model needs two classes, a pool and positive smoothing"
            )


@dataclass(frozen=True)
class Units:
    """Ids of the clustering units: end-of-text first, then the pools, then individual words.

    ``words`` and ``numbers`` hold the broadcast words and their unit ids. Other individually
    clustered words are joined to the texts that contain them and added by :meth:`slices`.
    """

    words: pa.Array
    numbers: pa.Array
    n_pools: int
    n_singles: int

    def __len__(self) -> int:
        return 1 + self.n_pools + self.n_singles

    def slices(
        self, texts: pa.Array, joined_units: pa.Array
    ) -> Iterator[tuple[pa.Array, "Units"]]:
        """Yield slices of ``texts``, each with this mapping extended by its joined units."""
        for start, chunk in text_slices(texts, _SLICE_BYTES):
            words, unit_ids = (
                joined_units[start : start + len(chunk)].flatten().flatten()
            )
            words = pa.concat_arrays([self.words, words.cast(self.words.type)])
            unit_ids = pa.concat_arrays([self.numbers, unit_ids])
            yield chunk, replace(self, words=words, numbers=unit_ids)

    def of(self, words: pa.Array) -> np.ndarray:
        """Look up the unit id of each word, falling back to its suffix pool."""
        encoded = pc.dictionary_encode(words)
        distinct_words = encoded.dictionary
        data, offsets = byte_view(distinct_words)
        suffix_hashes = np.zeros(len(distinct_words), np.uint32)
        for i in range(1, SUFFIX_BYTES + 1):
            suffix_hashes += data[np.maximum(offsets[1:] - i, offsets[:-1])]
            suffix_hashes *= np.uint32(2654435761)
        word_ids = _lookup_word_ids(distinct_words, self.words, self.numbers)
        unit_ids = np.where(
            word_ids > 0, word_ids, 1 + (suffix_hashes >> 12) % self.n_pools
        )
        return unit_ids[encoded.indices.to_numpy()]

    def bigrams(
        self, words: pa.Array, text_idx: np.ndarray, n_texts: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's previous and current unit ids. ``BOUNDARY`` precedes every text."""
        unit_ids = np.full(1 + len(words) + n_texts, BOUNDARY)
        unit_ids[1 + np.arange(len(words)) + text_idx] = self.of(words)
        return unit_ids[:-1], unit_ids[1:]


@dataclass(frozen=True)
class ClassModel:
    """A trained model. A word's emission probability is its smoothed count over the class mass."""

    word_counts: DataFrame
    frequent: pa.Table
    n_texts: int
    n_tokens: int
    n_types: int
    min_count: int
    units: Units
    joined_units: DataFrame | None
    classes: np.ndarray
    transitions: np.ndarray
    class_mass: np.ndarray
    smoothing: float

    @classmethod
    def train(
        cls, docs: DataFrame, settings: ClassModelSettings = ClassModelSettings()
    ) -> "ClassModel":
        """Train on all documents, including duplicate rows. Ties are broken lexicographically.

        An empty corpus gives an empty vocabulary, but every text still gets a finite score.
        """
        n_texts = docs.count()
        word_counts = materialize(count_words(docs))
        frequent_words = most_frequent(word_counts, settings.broadcast_words)
        units, joined_units = _assign_word_units(
            word_counts, frequent_words, settings.min_count, settings.n_pools
        )
        type_counts, token_counts = _unit_totals(
            _word_units(word_counts, units, joined_units), len(units)
        )
        type_counts[BOUNDARY], token_counts[BOUNDARY] = 1, n_texts

        def extract_bigrams(batch: pa.RecordBatch) -> Iterator[Bigrams]:
            for texts, slice_units in units.slices(batch["text"], batch["joined"]):
                yield *slice_units.bigrams(*split_words(texts), len(texts)), None

        texts = _with_joined_units(docs.select("text"), units, joined_units)
        classes, transition_counts = cluster(
            texts,
            extract_bigrams,
            token_counts,
            settings.n_classes,
            settings.max_sweeps,
        )

        vocab_sizes = type_counts.copy()
        vocab_sizes[
            1 : 1 + units.n_pools
        ] += 1  # Reserve an out-of-vocabulary entry in each pool
        class_mass = np.bincount(
            classes, token_counts + settings.smoothing * vocab_sizes, settings.n_classes
        )
        transition_counts[:, class_mass > 0] += settings.smoothing
        return cls(
            word_counts=word_counts,
            frequent=frequent_words,
            n_texts=n_texts,
            n_tokens=int(token_counts.sum()),
            n_types=int(type_counts[token_counts > 0].sum()),
            min_count=settings.min_count,
            units=units,
            joined_units=joined_units,
            classes=classes,
            transitions=transition_counts
            / transition_counts.sum(axis=1, keepdims=True),
            class_mass=class_mass,
            smoothing=settings.smoothing,
        )

    @classmethod
    def load(cls, folder: Folder) -> "ClassModel":
        """Load a model written by :meth:`save`."""
        params = folder.require_json("classes")
        word_counts = (folder / "words").read_table()
        frequent_words = most_frequent(word_counts, params.pop("n_frequent"))
        n_pools = params.pop("n_pools")
        units, joined_units = _assign_word_units(
            word_counts, frequent_words, params["min_count"], n_pools
        )
        arrays = {name: np.array(params.pop(name)) for name in _ARRAY_FIELDS}
        return cls(
            word_counts,
            frequent_words,
            units=units,
            joined_units=joined_units,
            **arrays,
            **params,
        )

    def save(self, folder: Folder) -> None:
        """Save the model so it can be used to score other corpora."""
        (folder / "words").write_table(self.word_counts)
        params = {
            **{name: getattr(self, name) for name in _SCALAR_FIELDS},
            "n_frequent": len(self.frequent),
            "n_pools": self.units.n_pools,
            **{name: getattr(self, name).tolist() for name in _ARRAY_FIELDS},
        }
        folder.write_json("classes", params)

    def word_classes(self) -> DataFrame:
        """Return each training ``word`` with its count ``n`` and its ``word_class``."""
        classes = pa.array(self.classes, pa.int32())

        def lookup_classes(unit_ids: pa.Array) -> pa.Array:
            return classes.take(unit_ids)

        word_units = _word_units(self.word_counts, self.units, self.joined_units)
        return word_units.select(
            "word", "n", F.arrow_udf(lookup_classes, "int")("unit").alias("word_class")
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each document under the model.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the
        text's log10 probability), ``perplexity``, and a baseline ``unigram_score`` (the log10
        probability under a unigram model with add-one smoothing).

        A null or empty text is a single end-of-text token, and texts are never truncated. Rows with
        null or duplicate ids are scored independently. Other columns are ignored.
        """
        texts = _with_joined_units(
            docs.select("doc_id", "text"), self.units, self.joined_units
        )
        partial_scores = texts.select(
            "doc_id", expand_struct(self._score_frequent_words())
        )
        partial_scores = materialize(
            partial_scores.withColumn("row", F.monotonically_increasing_id())
        )
        other_words = partial_scores.select(
            "row", F.explode("other_words").alias("word")
        )
        adjustments = summarize(
            other_words.join(self.word_counts, "word"),
            ["row"],
            more_known="count(*)",
            more_unigram="sum(log10(n + 1))",
            more_score=f"sum(log10(n / {literal(self.smoothing)} + 1))",
        )
        log_normalizer = f"log10({literal(self.n_tokens + self.n_types + 1)})"
        scores = project(
            partial_scores.drop("other_words").join(adjustments, "row", "left"),
            ["doc_id", "n_tokens"],
            n_known="n_known + coalesce(more_known, 0)",
            unigram_score=f"unigram_sum + coalesce(more_unigram, 0) - n_tokens * {log_normalizer}",
            score="score + coalesce(more_score, 0)",
        )
        return with_columns(scores, perplexity="pow(10, -score / n_tokens)")

    def _score_frequent_words(self) -> Column:
        """Compute partial scores for ``text`` from frequent-word counts and list its other words."""
        units = self.units
        classes = self.classes
        smoothing = self.smoothing
        n_end_tokens = self.n_texts
        frequent_words, counts = (
            self.frequent[name].combine_chunks() for name in ("word", "n")
        )
        is_nonempty = self.class_mass > 0
        transition_scores = np.zeros_like(self.transitions)
        transition_scores[:, is_nonempty] = np.log10(
            self.transitions[:, is_nonempty] / self.class_mass[is_nonempty]
        )

        def score_slice(texts: pa.Array, slice_units: Units) -> pa.Array:
            n_texts = len(texts)
            words, text_idx = split_words(texts)
            encoded = pc.dictionary_encode(words)
            freqs = _lookup_word_ids(encoded.dictionary, frequent_words, counts)[
                encoded.indices.to_numpy()
            ]
            n_tokens = np.bincount(text_idx, minlength=n_texts) + 1
            previous, current = slice_units.bigrams(encoded, text_idx, n_texts)
            bigram_scores = transition_scores[classes[previous], classes[current]]

            def sum_log_counts(alpha: float) -> np.ndarray:
                return np.bincount(
                    text_idx, np.log10(freqs + alpha), n_texts
                ) + np.log10(n_end_tokens + alpha)

            return to_struct_array(
                n_tokens=n_tokens,
                n_known=np.bincount(text_idx[freqs > 0], minlength=n_texts)
                + (n_end_tokens > 0),
                unigram_sum=sum_log_counts(1),
                score=sum_log_counts(smoothing)
                + np.add.reduceat(bigram_scores, n_tokens.cumsum() - n_tokens),
                other_words=group_into_lists(
                    words.filter(freqs == 0), text_idx[freqs == 0], n_texts
                ),
            )

        def score_batches(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for batch in batches:
                for texts, slice_units in units.slices(*batch):
                    yield score_slice(texts, slice_units)

        return F.arrow_udf(score_batches, _PARTIAL_SCORE_SCHEMA)("text", "joined")


def _lookup_word_ids(
    distinct_words: pa.Array, vocabulary: pa.Array, values: pa.Array
) -> np.ndarray:
    """Look up each distinct word in ``vocabulary`` and return its value, or 0 if it is missing.

    Arrow rebuilds its hash table on every call, so the input words are used as the value set rather
    than the full vocabulary.
    """
    indices = pc.index_in(vocabulary, value_set=distinct_words)
    result = np.zeros(len(distinct_words), np.int64)
    result[indices.drop_null().to_numpy()] = values.filter(
        indices.is_valid()
    ).to_numpy()
    return result


def _assign_word_units(
    word_counts: DataFrame, frequent_words: pa.Table, min_count: int, n_pools: int
) -> tuple[Units, DataFrame | None]:
    """Assign unit ids to words seen at least ``min_count`` times, by descending count, then word.

    All of them are broadcast if they fit within the size limit for frequent words. Otherwise the
    non-frequent ones are returned in a DataFrame of ``word`` and ``unit``.
    """
    ranked_words = word_counts.filter(F.col("n") >= min_count).orderBy(
        F.desc("n"), "word"
    )
    ranked_words = materialize(
        with_columns(
            ranked_words,
            part="spark_partition_id()",
            place="monotonically_increasing_id()",
        )
    )
    partition_stats = summarize(
        ranked_words,
        ["part"],
        first="min(place)",
        n="count(*)",
        size="sum(octet_length(word))",
    )
    partition_stats = sorted(
        collect_summary(partition_stats, "partitions of the vocabulary")
    )
    starts = lengths_to_offsets([stats.n for stats in partition_stats] or [0]).tolist()
    id_offsets = [0] * (partition_stats[-1].part + 1 if partition_stats else 1)
    for stats, start in zip(partition_stats, starts):
        id_offsets[stats.part] = 1 + n_pools + start - stats.first
    broadcast_units, joined_units = (
        project(
            ranked_words, ["word"], unit=f"place + {literal_at(id_offsets, 'part')}"
        ),
        None,
    )

    n_words = starts[-1]
    total_bytes = sum(stats.size for stats in partition_stats)
    if (
        n_words > len(frequent_words)
        or total_bytes > len(frequent_words) * MAX_FREQUENT_WORD_BYTES
    ):
        is_short = F.octet_length("word") <= MAX_FREQUENT_WORD_BYTES
        is_broadcast = is_short & (F.col("unit") <= n_pools + len(frequent_words))
        broadcast_units, joined_units = broadcast_units.filter(
            is_broadcast
        ), broadcast_units.filter(~is_broadcast)
    words, unit_ids = (
        column.combine_chunks() for column in broadcast_units.toArrow().columns
    )
    return Units(words, unit_ids, n_pools, n_words), joined_units


def _word_units(
    word_counts: DataFrame, units: Units, joined_units: DataFrame | None
) -> DataFrame:
    """Return each ``word`` with its count ``n`` and its ``unit``."""
    unit_col = make_text_udf(lambda words: pa.array(units.of(words)), "bigint")("word")
    if joined_units is None:
        return word_counts.withColumn("unit", unit_col)
    return word_counts.join(joined_units, "word", "left").withColumn(
        "unit", F.coalesce("unit", unit_col)
    )


def _unit_totals(word_units: DataFrame, n_units: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct word count and the token count of each unit."""
    unit_stats = summarize(
        word_units, ["unit"], types="count(*)", tokens="sum(n)"
    ).toArrow()
    totals = np.zeros((2, n_units), np.int64)
    totals[:, unit_stats["unit"].to_numpy()] = (
        unit_stats["types"].to_numpy(),
        unit_stats["tokens"].to_numpy(),
    )
    return totals[0], totals[1]


def _with_joined_units(
    docs: DataFrame, units: Units, joined_units: DataFrame | None
) -> DataFrame:
    """Add a ``joined`` column with each text's individually clustered, non-broadcast words."""
    if joined_units is None:
        return with_columns(
            docs, joined="CAST(NULL AS array<struct<word string, unit bigint>>)"
        )

    def find_missing_words(texts: pa.Array) -> pa.Array:
        words, text_idx = split_words(texts)
        is_missing = ~pc.is_in(words, units.words).to_numpy(zero_copy_only=False)
        return to_struct_array(
            words=group_into_lists(
                words.filter(is_missing), text_idx[is_missing], len(texts)
            )
        )

    indexed_docs = materialize(docs.withColumn("row", F.monotonically_increasing_id()))
    missing_words_col = make_text_udf(
        find_missing_words, "words array<string>", _SLICE_BYTES
    )("text")
    missing_words = project(
        indexed_docs.select("row", expand_struct(missing_words_col)),
        ["row"],
        word="explode(array_distinct(words))",
    )
    units_by_row = summarize(
        missing_words.join(joined_units, "word"),
        ["row"],
        joined="collect_list(struct(word, unit))",
    )
    return indexed_docs.join(units_by_row, "row", "left").drop("row")
