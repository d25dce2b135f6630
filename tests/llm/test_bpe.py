"""Test the finite-state transducer lexicon, and compare BPE with the tokenizers library."""

import hashlib
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tabforge.frames import create_local_df
from tabforge.llm.bpe import BpeCodec
from tabforge.llm.lexicon import N_LABELS, Lexicon, compile_lexicon
from tabforge.llm.queries import WORD_BPE_FILE, encode_and_decode
from tabforge.llm.vocabularies import vocabulary_path
from tabforge.llm.word_bpe import WordBpe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_path(WORD_BPE_FILE))


@pytest.fixture(scope="module")
def codec(odd):
    return BpeCodec.compile(odd, vocabulary_path(WORD_BPE_FILE), lexicon_words=300)


def mapped(entries, tmp_path):
    (tmp_path / "lexicon").write_bytes(compile_lexicon(entries))
    return Lexicon.mapped(str(tmp_path / "lexicon"))


def assert_matches_library(codec, tokenizer, docs_df):
    expected = []
    for row in docs_df.collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        expected.append(
            (row.doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False))
        )
    actual = sort_rows(codec.encode(docs_df, with_decoded=True).collect())
    assert [
        a[0] for a, b in zip(actual, sort_rows(expected), strict=True) if a != b
    ] == []


def test_lexicon_lookup_matches_only_compiled_words(tmp_path):
    rng = random.Random(1)
    words = sorted(
        {bytes(rng.choices(b"\0ab\xff", k=rng.randint(1, 6))) for _ in range(900)}
    )
    entries = {word: rng.choices(range(3), k=rng.randint(0, 4)) for word in words[::2]}
    is_known, ids = mapped(entries, tmp_path).look_up(pa.array(words))
    assert is_known.tolist() == [word in entries for word in words]
    assert ids.to_pylist() == [entries.get(word, []) for word in words]


def test_lexicon_shares_suffixes_and_loads_zero_copy(tmp_path):
    stems = {b"walk": 1, b"jump": 2, b"talk": 3}
    suffixes = {b"ing": 8, b"ed": 9}
    entries = {a + b: [stems[a], suffixes[b]] for a in stems for b in suffixes}
    allocated_before = pa.total_allocated_bytes()
    lexicon = mapped(entries, tmp_path)
    assert pa.total_allocated_bytes() <= allocated_before
    # States: root, three each for "alk" and "ump", the suffix branch, "ng", "g", "d" and final.
    assert len(set(lexicon.arcs["key"].to_numpy() // N_LABELS)) == 12


def test_edge_case_encoding_matches_library(spark, codec, library, odd):
    parts = "<|endoftext|> <|startoftext|> <|ENDOFTEXT|> 's 'LL ' ! 12 ٣ aaaa the İ ß Σ ẞ".split()
    parts += [" ", " ", "\n", "\x1f", "\x85", " ", "​", "́", "가", "😀", "</w>"]
    rng = random.Random(2)
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 20))) for _ in range(2000)]
    texts += ["a" * 200_001, "".join(rng.choices("abcdef", k=20_000)), "!?" * 5000]
    assert_matches_library(codec, library, create_documents_df(spark, texts))
    assert_matches_library(codec, library, odd)


def test_basic_multilingual_plane_encoding_matches_library(spark, codec, library):
    code_points = [p for p in range(0x10000) if not 0xD800 <= p < 0xE000]
    texts = [
        " ".join(f"A{chr(p)}." for p in code_points[i : i + 64])
        for i in range(0, len(code_points), 64)
    ]
    assert_matches_library(codec, library, create_documents_df(spark, texts))


def test_codec_compiled_from_empty_corpus_still_encodes(library, odd, empty):
    codec = BpeCodec.compile(empty, vocabulary_path(WORD_BPE_FILE))
    assert codec.encode(empty).isEmpty() and codec.encode(odd).count() == len(
        EDGE_CASE_ROWS
    )
    assert_matches_library(codec, library, odd)


def test_decode_restores_words_and_skips_unknown_ids(spark, codec, library):
    text = (
        " ".join(generate_text(3, 500, "de").replace(".", "").replace(",", "").split())
        + " 漢字 😀"
    )
    encoded_df = codec.encode(create_documents_df(spark, [text]))
    assert encoded_df.select(codec.decode("ids", as_words=True)).first()[0] == text
    rows = [([320, None, -1, 60_000, 49_407],), (None,), ([],)]
    ids_df = create_local_df(spark, rows, "ids array<int>")
    decoded = [row[0] for row in ids_df.select(codec.decode("ids")).collect()]
    assert decoded == [
        library.decode([320, 60_000, 49_407], skip_special_tokens=False),
        "",
        "",
    ]


def test_rejects_unsupported_vocabulary_type():
    with pytest.raises(ValueError, match="word ends"):
        WordBpe.load(vocabulary_path("byte_bpe_50k.json"))


def test_encode_and_decode_job_matches_library(spark, tables, delivered, library):
    def compute_expected_row(doc_id, text):
        ids = library.encode(text or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in texts),
        )

    expected = [
        compute_expected_row(doc_id, row["text"]) for doc_id, row in delivered.items()
    ]
    assert sort_rows(encode_and_decode(spark, tables).collect()) == sort_rows(expected)
