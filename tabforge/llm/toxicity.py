"""Learn sentence-level toxicity from document labels with noisy-or multiple-instance learning.

A document is a bag of sentences, and is toxic if any of them is:

    P(document) = 1 - (1 - leak) * product of (1 - P(sentence))

A sentence's probability is a logistic function of its cues: the words and word stems selected as
features. It is shifted so that a sentence without cues scores exactly 0; otherwise every very long
text would be classified as toxic.

Spark selects the cues from document frequencies and reduces each sampled document to its cues per
sentence. The few thousand weights are then fitted on these small bags on the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.execution import materialize
from tabforge.frames import with_columns, summarize
from tabforge.functions.sql import literal
from tabforge.llm.arrays import group_into_lists, to_struct_array
from tabforge.llm.documents import (
    bounded_sample,
    expand_struct,
    make_text_udf,
    text_slices,
)
from tabforge.llm.words import Terms, TermScanner
from tabforge.sources.storage import Folder

STEM_LENGTHS = (5, 6, 7)
SENTENCE_ENDS = ".!?\n。！？"

_SCORES_SCHEMA = (
    "score double, sentences array<struct<start bigint, end bigint, score double>>"
)


@dataclass(frozen=True)
class ToxicitySettings:
    """For each label, training reads at most ``sample_documents`` ids and ``sample_bytes`` of text.

    Cues are the ``max_cues`` words and stems most associated with toxic documents, with a
    log-likelihood ratio of at least ``min_evidence``. ``penalty`` is the L2 penalty on the weight
    of a cue at that threshold. It scales with the inverse square of a cue's log-likelihood ratio.
    """

    sample_documents: int = 50_000
    sample_bytes: int = 48 << 20
    max_cues: int = 4096
    min_evidence: float = 5.0
    penalty: float = 0.3
    n_steps: int = 250


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-or model: hashed cues, positive weights, a logit bias, and the leak as a hazard."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: ToxicitySettings = ToxicitySettings(),
    ) -> "ToxicityModel":
        """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

        Null ids and labels are ignored, and an id with both labels is treated as toxic. If either
        class is missing, no cues are selected and every text gets the same score: below 0.5,
        unless most examples were toxic.
        """
        doc_labels = summarize(
            labels.where("toxic IN (0, 1)"), ["doc_id"], toxic="max(toxic) = 1"
        )
        sampled_labels = materialize(
            bounded_sample(doc_labels, "toxic", settings.sample_documents, cost="1")
        )
        labelled = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        sample = materialize(bounded_sample(labelled, "toxic", settings.sample_bytes))
        cues, evidence = _select_features(sample, settings)
        penalties = settings.penalty * (settings.min_evidence / evidence) ** 2
        weights, bias, leak = _fit(_Bags.of(sample, cues), penalties, settings.n_steps)
        return cls(cues[weights > 0], weights[weights > 0], bias, leak)

    @classmethod
    def load(cls, folder: Folder) -> "ToxicityModel":
        """Load a model written by :meth:`save`."""
        saved = folder.require_json("toxicity")
        cues = np.array(saved["cues"], np.int64)
        weights = np.array(saved["weights"])
        return cls(cues, weights, saved["bias"], saved["leak"])

    def save(self, folder: Folder) -> None:
        """Save the model so it can be used to score other corpora."""
        arrays = {"cues": self.cues.tolist(), "weights": self.weights.tolist()}
        folder.write_json("toxicity", {"bias": self.bias, "leak": self.leak, **arrays})

    def score(self, docs: DataFrame, min_sentence_score: float = 0.1) -> DataFrame:
        """Return ``doc_id``, toxicity probability ``score`` and flagged ``sentences`` per document.

        Sentences scoring at least ``min_sentence_score`` are listed in order, each with its
        ``start`` and ``end`` code point offsets and its own ``score``. Scores depend only on the
        text, which may be of any length; null and empty texts get the leak probability. Scoring
        needs no shuffle, so it also works on streaming DataFrames.
        """
        scanner = TermScanner()
        cue_index = pd.Index(self.cues)
        weights = self.weights
        bias = self.bias
        leak = self.leak

        def score_batch(texts: pa.Array) -> pa.Array:
            sentences = _Sentences.of(scanner.scan(texts))
            sentence_ids, cue_ids = sentences.find(cue_index)
            weight_sums = np.bincount(
                sentence_ids, weights[cue_ids], len(sentences.owners)
            )
            hazards = _hazards(weight_sums, bias)
            scores = -np.expm1(-hazards)
            is_flagged = scores >= min_sentence_score
            spans = to_struct_array(
                start=sentences.starts, end=sentences.ends, score=scores
            ).filter(is_flagged)
            return to_struct_array(
                score=-np.expm1(
                    -leak - np.bincount(sentences.owners, hazards, len(texts))
                ),
                sentences=group_into_lists(
                    spans, sentences.owners[is_flagged], len(texts)
                ),
            )

        return docs.select(
            "doc_id", expand_struct(make_text_udf(score_batch, _SCORES_SCHEMA)("text"))
        )


@dataclass(frozen=True)
class _Sentences:
    """Sentence spans and features for a batch of texts, with each feature's sentence index."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    feature_sentences: np.ndarray

    @classmethod
    def of(cls, terms: Terms) -> "_Sentences":
        delimiter_offsets = np.flatnonzero(
            np.isin(terms.code_points, [*map(ord, SENTENCE_ENDS)], kind="sort")
        )
        is_boundary = np.zeros(len(terms.starts) + 1, bool)
        is_boundary[0] = is_boundary[
            np.searchsorted(terms.starts, delimiter_offsets)
        ] = True
        bounds = np.flatnonzero(is_boundary)
        sentence_ids = np.cumsum(is_boundary[:-1]) - 1
        features = [terms.hashes()]
        feature_sentences = [sentence_ids]
        for length in STEM_LENGTHS:
            has_stem = terms.ends - terms.starts >= length
            starts = terms.starts[has_stem]
            features.append(~terms.hasher.between(starts, starts + length))
            feature_sentences.append(sentence_ids[has_stem])
        text_ids = terms.owners[bounds[:-1]]
        return cls(
            owners=text_ids,
            starts=terms.starts[bounds[:-1]] - terms.text_offsets[text_ids],
            ends=terms.ends[bounds[1:] - 1] - terms.text_offsets[text_ids],
            features=np.concatenate(features).view(np.int64),
            feature_sentences=np.concatenate(feature_sentences),
        )

    def find(self, cues: pd.Index) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, cue index) pairs, sorted, as two arrays."""
        cue_ids = cues.get_indexer(self.features)
        stride = len(cues) + 1
        is_cue = cue_ids >= 0
        return np.divmod(
            np.unique(self.feature_sentences[is_cue] * stride + cue_ids[is_cue]), stride
        )


def _select_features(
    sample: DataFrame, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features overrepresented in toxic documents and their log-likelihood ratios."""
    scanner = TermScanner()

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            for offset, texts in text_slices(batch["text"]):
                sentences = _Sentences.of(scanner.scan(texts))
                codes, features = pd.factorize(sentences.features)
                text_ids = sentences.owners[sentences.feature_sentences]
                codes, text_ids = np.divmod(
                    pd.unique(codes * len(texts) + text_ids), len(texts)
                )
                n_docs = np.bincount(codes)
                n_toxic = np.bincount(
                    codes[is_toxic[offset + text_ids]], minlength=len(n_docs)
                )
                yield pa.record_batch(
                    {"feature": features, "toxic": n_toxic, "n": n_docs}
                )

    partial_counts = sample.mapInArrow(
        count_doc_frequencies, "feature bigint, toxic bigint, n bigint"
    )
    counts = materialize(
        summarize(partial_counts, ["feature"], toxic="sum(toxic)", n="sum(n)")
    )
    base_rate = summarize(counts, share="try_divide(sum(toxic), sum(n))").first().share
    if base_rate in (None, 0, 1):
        return np.zeros(0, np.int64), np.zeros(0)
    candidates = with_columns(
        counts.where(f"toxic > n * {literal(base_rate)}"),
        evidence=f"""toxic * ln(toxic / n / {literal(base_rate)})
            + coalesce((n - toxic) * ln((n - toxic) / n / {literal(1 - base_rate)}), 0)""",
    )
    selected = candidates.where(F.col("evidence") >= settings.min_evidence)
    selected = (
        selected.orderBy(F.desc("evidence"), "feature")
        .limit(settings.max_cues)
        .toArrow()
    )
    return selected["feature"].to_numpy(), selected["evidence"].to_numpy()


@dataclass(frozen=True)
class _Bags:
    """Sparse training data: document labels and the cues of each sentence that has any."""

    is_toxic: np.ndarray
    sentence_documents: np.ndarray
    cue_sentences: np.ndarray
    cues: np.ndarray

    @classmethod
    def of(cls, sample: DataFrame, cues: np.ndarray) -> "_Bags":
        scanner, cue_index = TermScanner(), pd.Index(cues)

        def extract_sentence_cues(texts: pa.Array) -> pa.Array:
            sentences = _Sentences.of(scanner.scan(texts))
            sentence_ids, cue_ids = sentences.find(cue_index)
            unique_sentence_ids, inverse = np.unique(sentence_ids, return_inverse=True)
            sentence_cues = group_into_lists(cue_ids, inverse, len(unique_sentence_ids))
            return group_into_lists(
                sentence_cues, sentences.owners[unique_sentence_ids], len(texts)
            )

        bag = make_text_udf(extract_sentence_cues, "array<array<int>>")("text")
        rows = (
            sample.select("doc_id", "toxic", bag.alias("bag"))
            .toArrow()
            .sort_by("doc_id")
        )
        bags = rows["bag"].combine_chunks()
        return cls(
            is_toxic=rows["toxic"].to_numpy(),
            sentence_documents=bags.value_parent_indices().to_numpy(),
            cue_sentences=bags.flatten().value_parent_indices().to_numpy(),
            cues=bags.flatten().flatten().to_numpy(),
        )

    def gradient(self, weights: np.ndarray, bias: float, log_leak: float) -> np.ndarray:
        """Return the gradient of the negative log-likelihood for the weights, bias and log leak."""
        leak = np.exp(log_leak)
        weight_sums = np.bincount(
            self.cue_sentences, weights[self.cues], len(self.sentence_documents)
        )
        doc_hazards = np.bincount(
            self.sentence_documents, _hazards(weight_sums, bias), len(self.is_toxic)
        )
        doc_grad = 1 + self.is_toxic / np.expm1(-leak - doc_hazards)
        sentence_grad = doc_grad[self.sentence_documents]
        activations = _logistic(bias + weight_sums)
        weight_grad = np.bincount(
            self.cues, (sentence_grad * activations)[self.cue_sentences], len(weights)
        )
        bias_grad = sentence_grad @ (activations - _logistic(bias))
        # One empty pseudo-document with label 0.1 keeps the leak probability away from 0 and 1.
        leak_grad = leak * (doc_grad.sum() + 1 + 0.1 / np.expm1(-leak))
        return np.append(weight_grad, [bias_grad, leak_grad])


def _fit(
    bags: _Bags, penalties: np.ndarray, n_steps: int
) -> tuple[np.ndarray, float, float]:
    """Fit non-negative weights, the bias and the leak with resilient backpropagation (Rprop)."""
    n_cues = len(penalties)
    params = np.append(np.ones(n_cues), [-6.0, -4.0])
    lower_bounds = np.append(np.zeros(n_cues), [-12.0, -12.0])
    upper_bounds = np.append(np.full(n_cues, 30.0), [-2.0, 2.0])
    step_sizes = np.full(len(params), 0.1)
    prev_signs = np.zeros(len(params))
    for _ in range(n_steps):
        grad = bags.gradient(params[:n_cues], *params[n_cues:])
        grad[:n_cues] += penalties * params[:n_cues]
        sign_product = np.sign(grad) * prev_signs
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1.0),
            0.5,
        )
        prev_signs = np.where(sign_product < 0, 0, np.sign(grad))
        params = np.clip(params - prev_signs * step_sizes, lower_bounds, upper_bounds)
    return params[:n_cues], float(params[-2]), float(np.exp(params[-1]))


def _hazards(weight_sums: np.ndarray, bias: float) -> np.ndarray:
    """Return each sentence's hazard, -ln(1 - P(sentence)), which is additive under noisy-or."""
    return np.logaddexp(0, bias + weight_sums) - np.logaddexp(0, bias)


def _logistic(logits: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
