"""Corpus pipeline: language filtering, deduplication, decontamination, redaction and tokenization.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from tabforge.execution import new_work_dir
from tabforge.llm.decontamination import drop_contaminated
from tabforge.llm.documents import in_fold
from tabforge.llm.language import LanguageIdentifier
from tabforge.llm.queries import (
    CLASSIFIER_HOLDOUT,
    RANK_FILE,
    encoded_with_digests,
    read_table,
)
from tabforge.llm.secrets import SecretScanner
from tabforge.llm.simhash import SimHash
from tabforge.llm.vocabularies import vocabulary_path
from tabforge.sources.storage import Folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, empty or not in a language learned from ``lang``.

    ``lang`` is only a training label; a document's own value, null or not, is ignored at inference.
    """
    identifier = LanguageIdentifier.train(docs.filter(~in_fold(*CLASSIFIER_HOLDOUT)))
    return identifier.keep_identified(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest id per group."""
    return SimHash(shingle_words=3, max_distance=2).drop_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a passage with ``benchmark``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder, preserving all rows and all other text."""
    return SecretScanner(vocabulary_path(RANK_FILE)).redact(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids and their digests for each row. Null and empty texts produce no ids."""
    return encoded_with_digests(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared directory.

    An empty input table produces an empty result.
    """
    work_dir = Folder(spark, new_work_dir(spark, "corpus"))
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = (work_dir / name).write_table(stage(spark, docs, sf_dir))
    return docs
