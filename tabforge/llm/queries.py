"""Predefined jobs over a directory with the tables ``documents``, ``labels`` and ``benchmark``.

Each job applies one operator to all documents using its production settings. Large outputs, such
as texts and token ids, are reported as counts and SHA-256 digests.
"""

from pyspark.sql import DataFrame, SparkSession

from tabforge.frames import project
from tabforge.functions.sql import literal
from tabforge.llm.bpe import BpeCodec
from tabforge.llm.class_model import ClassModel
from tabforge.llm.decontamination import find_overlaps
from tabforge.llm.documents import in_fold
from tabforge.llm.language import LanguageIdentifier
from tabforge.llm.quality import QualityFilter
from tabforge.llm.repeats import remove_repeats
from tabforge.llm.secrets import RANDOM, SECRET_PATTERNS, SecretScanner
from tabforge.llm.simhash import SimHash
from tabforge.llm.toxicity import ToxicityModel
from tabforge.llm.vocabularies import vocabulary_path

RANK_FILE = "byte_bpe_50k.tiktoken"
WORD_BPE_FILE = "word_bpe_49k.json"

# Folds held out from training, as (number of folds, fold index).
CLASSIFIER_HOLDOUT = (5, 0)
LANGUAGE_MODEL_HOLDOUT = (7, 2)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's secrets by kind, and list them as ``kind:start:end``.

    ``base_sha256`` is the digest of that list, excluding strings flagged only for looking random.
    """
    findings = SecretScanner(vocabulary_path(RANK_FILE)).scan(
        read_table(spark, data_dir)
    )

    def count_spans(kind: str) -> str:
        return f"bigint(size(filter(spans, s -> s.kind = {literal(kind)})))"

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return project(
        findings,
        ["doc_id"],
        **{f"n_{kind}": count_spans(kind) for kind in SECRET_PATTERNS},
        base_sha256=f"sha2({format_spans(f'filter(spans, s -> s.kind != {literal(RANDOM)})')}, 256)",
        spans=format_spans("spans"),
        n_random=count_spans(RANDOM),
    )


def score_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document under a class bigram model and under an add-one unigram baseline."""
    docs = read_table(spark, data_dir)
    held_out = in_fold(*LANGUAGE_MODEL_HOLDOUT)
    model = ClassModel.train(docs.filter(~held_out))
    return project(
        model.score(docs).withColumn("held_out", held_out),
        ["doc_id", "held_out", "n_tokens", "n_known"],
        train_tokens=literal(model.n_tokens),
        base_score="unigram_score",
        score="score",
        perplexity="perplexity",
    )


def find_benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the passages that documents share with benchmark items. Clean documents are omitted."""
    return find_overlaps(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def screen_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against quality rules with limits calibrated per language."""
    docs = read_table(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return project(
        QualityFilter().screen(docs, labels, stratum="lang"),
        [
            "doc_id",
            *count_columns,
            "base_failed",
            "kept",
            "stratum",
            "false_rejection_bound",
        ],
        broken_rules="array_join(broken_rules, ',')",
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and list its flagged sentences as ``start:end``."""
    docs = read_table(spark, data_dir)
    held_out = in_fold(*CLASSIFIER_HOLDOUT)
    model = ToxicityModel.train(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return project(
        model.score(docs).withColumn("held_out", held_out),
        ["doc_id", "held_out", "score"],
        predicted="int(score >= 0.5)",
        sentences="array_join(transform(sentences, s -> concat_ws(':', s.start, s.end)), ',')",
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document."""
    docs = read_table(spark, data_dir)
    held_out = in_fold(*CLASSIFIER_HOLDOUT)
    predictions = LanguageIdentifier.train(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "code_bits",
        "bits_per_byte",
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once, and summarize the result."""
    return project(
        remove_repeats(read_table(spark, data_dir)),
        ["doc_id", "n_bytes"],
        n_removed="n_bytes - length(kept)",
        n_spans="bigint(size(spans))",
        kept_sha256="sha2(kept, 256)",
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    return project(
        SimHash().group(read_table(spark, data_dir)),
        ["doc_id"],
        fingerprint="lower(lpad(hex(fingerprint), 16, '0'))",
        component_id="component_id",
        component_size="component_size",
    )


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip every document through BPE, and report digests of the ids and decoded text."""
    return encoded_with_digests(read_table(spark, data_dir)).drop("ids")


def encoded_with_digests(docs: DataFrame) -> DataFrame:
    """Return each document's token count, digests of its ids and decoded text, and its ``ids``."""
    codec = BpeCodec.compile(docs, vocabulary_path(WORD_BPE_FILE))
    return project(
        codec.encode(docs, with_decoded=True),
        ["doc_id"],
        n_tokens="bigint(size(ids))",
        ids_sha256="sha2(array_join(CAST(ids AS array<string>), ' '), 256)",
        decoded_sha256="sha2(decoded, 256)",
        ids="ids",
    )
