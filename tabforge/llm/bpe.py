"""BPE encoding and decoding, using a precomputed lexicon of the corpus's frequent words.

Spark counts the words, and the most frequent are encoded once and compiled into a transducer. Tasks
then look up each distinct word in their texts and apply the BPE merges only on a lookup miss.
Token ids match the tokenizers library regardless of which words are in the lexicon.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.execution import materialize, new_work_dir
from tabforge.llm.arrays import concat_lists_by_group, to_struct_array
from tabforge.llm.documents import expand_struct, make_text_udf
from tabforge.llm.lexicon import Lexicon, compile_lexicon
from tabforge.llm.word_bpe import WordBpe
from tabforge.llm.words import count_words, most_frequent, split_words
from tabforge.sources.storage import Folder

LEXICON_WORDS = 100_000
_SLICE_BYTES = 4 << 20
_DECODE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class BpeCodec:
    """A BPE vocabulary and the name of the lexicon file that Spark distributes to executors."""

    vocabulary: WordBpe
    lexicon_name: str

    @classmethod
    def compile(
        cls, docs: DataFrame, path: str, lexicon_words: int = LEXICON_WORDS
    ) -> "BpeCodec":
        """Build a codec from the tokenizer file at ``path`` and the frequent words in ``docs``.

        Frequency ties are broken alphabetically. The lexicon is written to shared storage so that
        executors added later can also fetch it.
        """
        spark = docs.sparkSession
        vocabulary = WordBpe.load(path)
        frequent_words = most_frequent(materialize(count_words(docs)), lexicon_words)
        pieces = vocabulary.pieces(frequent_words["word"].combine_chunks())[0].unique()
        entries = dict(zip(pieces.to_pylist(), vocabulary.merge(pieces).to_pylist()))
        entries |= {
            token: [token_id] for token, token_id in vocabulary.special_ids.items()
        }
        lexicon_bytes = compile_lexicon(
            {piece.encode(): ids for piece, ids in entries.items()}
        )
        lexicon_name = f"lexicon-{uuid.uuid4().hex}.arrow"
        lexicon_file = Folder(spark, new_work_dir(spark, "lexicon")).write_bytes(
            lexicon_name, lexicon_bytes
        )
        spark.sparkContext.addFile(lexicon_file.resolved().path)
        return cls(vocabulary, lexicon_name)

    def encode(self, docs: DataFrame, with_decoded: bool = False) -> DataFrame:
        """Return ``doc_id``, token ``ids`` and optionally the ``decoded`` text for each document.

        No special tokens are added, but any that appear in the text map to their ids. There is no
        truncation or padding. Null, empty and blank texts produce no ids. Duplicate rows are
        encoded independently, and other columns are ignored. No shuffle is required.
        """
        vocabulary = self.vocabulary
        lexicon_name = self.lexicon_name

        def encode_texts(texts: pa.Array) -> pa.Array:
            ids = _encode(
                texts, vocabulary, Lexicon.mapped(SparkFiles.get(lexicon_name))
            )
            if with_decoded:
                return to_struct_array(ids=ids, decoded=vocabulary.spell(ids))
            return to_struct_array(ids=ids)

        return_type = (
            "ids array<int>, decoded string" if with_decoded else "ids array<int>"
        )
        encoded = make_text_udf(encode_texts, return_type, _SLICE_BYTES)("text")
        return docs.select("doc_id", expand_struct(encoded))

    def decode(self, ids: Column | str, as_words: bool = False) -> Column:
        """Decode arrays of ids into space-separated tokens, matching the tokenizers library.

        With ``as_words``, tokens are concatenated up to each word boundary and decoded as UTF-8,
        which recovers the normalized words. Null and unknown ids are skipped, and a null array is
        treated as empty.
        """
        vocabulary = self.vocabulary

        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                    decoded = vocabulary.spell(batch.slice(start, _DECODE_BATCH_SIZE))
                    yield vocabulary.join_words(decoded) if as_words else decoded

        return F.arrow_udf(decode_ids, "string")(ids)


def _encode(texts: pa.Array, vocabulary: WordBpe, lexicon: Lexicon) -> pa.ListArray:
    """Tokenize texts, splitting each distinct word once and encoding each distinct piece once."""
    words, text_idx = split_words(texts, fold_case=False)
    words = words.dictionary_encode()
    pieces, word_idx = vocabulary.pieces(words.dictionary)
    pieces = pieces.dictionary_encode()

    in_lexicon, lexicon_ids = lexicon.look_up(pieces.dictionary)
    merged_ids = vocabulary.merge(pieces.dictionary.filter(~in_lexicon))
    take_idx = np.where(
        in_lexicon,
        np.arange(len(in_lexicon)),
        len(in_lexicon) + np.cumsum(~in_lexicon) - 1,
    )

    ids_by_piece = pa.concat_arrays([lexicon_ids, merged_ids]).take(
        take_idx[pieces.indices.to_numpy()]
    )
    ids_by_word = concat_lists_by_group(ids_by_piece, word_idx, len(words.dictionary))
    return concat_lists_by_group(ids_by_word.take(words.indices), text_idx, len(texts))
