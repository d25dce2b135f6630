"""Vectorized tokenization for lowercasing BPE vocabularies with an end-of-word suffix."""

import json
import re
from dataclasses import dataclass
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from tabforge.llm.arrays import byte_view, group_into_lists, offsets_to_parent_indices

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_BYTE_TO_UNICODE = [
    chr(byte if byte in _PRINTABLE_BYTES else 256 + _NON_PRINTABLE_BYTES.index(byte))
    for byte in range(256)
]
_UNICODE_TO_BYTE = {
    ord(character): byte for byte, character in enumerate(_BYTE_TO_UNICODE)
}

# Latin, Cyrillic, common punctuation and ideographs are unchanged by normalization and have the
# same case and category in all Unicode versions. Other words fall back to the tokenizer's tables.
_STABLE_WORD = r"^[\x{21}-\x{17F}\x{400}-\x{45F}\x{2010}-\x{2027}\x{4E00}-\x{9FA5}]*$"

_NO_RANK = np.uint32(2**32 - 1)
_MERGED_MARKER = -1
LONG_PIECE_BYTES = 1024


@dataclass(frozen=True)
class WordBpe:
    """A BPE model. ``tokens`` is indexed by id, and ``pairs`` and their ``merged`` ids by rank."""

    tokens: pa.Array
    special_ids: dict[str, int]
    word_end: str
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    pattern: str
    normalizer: Normalizer
    pre_tokenizer: PreTokenizer

    @classmethod
    def load(cls, path: str) -> "WordBpe":
        """Load a ``tokenizers`` JSON file, raising ValueError for unsupported vocabulary types."""
        content = Path(path).read_text(encoding="utf-8")
        config = json.loads(content)
        tokenizer = Tokenizer.from_str(content)
        model = config["model"]
        pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
        steps = [*(config["normalizer"] or {}).get("normalizers", []), *pre_tokenizers]
        expected_types = ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]
        word_end = model.get("end_of_word_suffix")
        if (
            [step["type"] for step in steps] != expected_types
            or config["decoder"]
            or not word_end
        ):
            raise ValueError(
                f"{path} is not a lower-casing BPE vocabulary with word ends"
            )
        vocab = tokenizer.get_vocab()
        return cls(
            tokens=pa.array(
                [tokenizer.id_to_token(i) for i in range(max(vocab.values()) + 1)]
            ),
            special_ids={
                token["content"]: token["id"] for token in config["added_tokens"]
            },
            word_end=word_end,
            byte_ids=np.array([vocab[char] for char in _BYTE_TO_UNICODE], np.int32),
            last_byte_ids=np.array(
                [vocab[char + word_end] for char in _BYTE_TO_UNICODE], np.int32
            ),
            pairs=pd.Index(
                [vocab[left] << 32 | vocab[right] for left, right in model["merges"]]
            ),
            merged=np.array(
                [vocab[left + right] for left, right in model["merges"]], np.int32
            ),
            pattern=pre_tokenizers[0]["pattern"]["Regex"],
            normalizer=tokenizer.normalizer,
            pre_tokenizer=tokenizer.pre_tokenizer,
        )

    def pieces(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalize and pre-tokenize words, returning the pieces and each piece's word index.

        Words must not contain ASCII whitespace. Merges never cross piece boundaries, and each
        special token is a separate piece.
        """
        special_re = re.compile(
            f"({'|'.join(map(re.escape, self.special_ids)) or ' '})"
        )
        is_stable = pc.and_not(
            pc.match_substring_regex(words, _STABLE_WORD),
            pc.match_substring_regex(words, special_re.pattern),
        ).to_numpy(zero_copy_only=False)
        stable_text = "\n".join([*words.filter(is_stable).to_pylist(), ""]).lower()
        pieces = regex.findall(f"\n|{self.pattern}", stable_text)
        for word in words.filter(~is_stable).to_pylist():
            for part in special_re.split(word):
                pieces += (
                    [part] if part in self.special_ids else self._split_exactly(part)
                )
            pieces.append("\n")
        pieces = pa.array(pieces, pa.string())
        is_separator = pc.equal(pieces, "\n").to_numpy(zero_copy_only=False)
        word_indices = np.argsort(~is_stable, kind="stable")[
            np.cumsum(is_separator)[~is_separator]
        ]
        order = np.argsort(word_indices, kind="stable")
        return pieces.filter(~is_separator).take(order), word_indices[order]

    def merge(self, pieces: pa.Array) -> pa.ListArray:
        """Encode non-empty pieces as token ids, merging by ascending rank, leftmost pair first."""
        data, offsets = byte_view(pieces)
        ids = self.byte_ids[data]
        last_positions = offsets[1:] - 1
        ids[last_positions] = self.last_byte_ids[data[last_positions]]
        piece_indices = offsets_to_parent_indices(offsets).astype(np.int32)
        is_long = (np.diff(offsets) > LONG_PIECE_BYTES)[piece_indices]
        ids[~is_long] = self._merge_in_step(ids[~is_long], piece_indices[~is_long])
        ids[is_long] = self._merge_by_rank(ids[is_long])
        is_token = ids != _MERGED_MARKER
        return group_into_lists(ids[is_token], piece_indices[is_token], len(pieces))

    def spell(self, ids: pa.ListArray) -> pa.Array:
        """Convert each id list to space-separated tokens, skipping null and unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self.tokens))
        row_indices = np.repeat(
            np.arange(len(ids)), ids.value_lengths().fill_null(0).to_numpy()
        )
        return pc.binary_join(
            group_into_lists(
                self.tokens.take(flat_ids[in_vocab]), row_indices[in_vocab], len(ids)
            ),
            " ",
        )

    def join_words(self, spelled: pa.Array) -> pa.Array:
        """Decode token strings from :meth:`spell` into space-separated words."""
        concatenated = pc.replace_substring(spelled, " ", "")
        encoded_texts = pc.ascii_rtrim(
            pc.replace_substring(concatenated, self.word_end, " "), " "
        )
        return pa.array(map(_decode_byte_level, encoded_texts.to_pylist()), pa.string())

    def _merge_in_step(self, ids: np.ndarray, piece_indices: np.ndarray) -> np.ndarray:
        """Return the id of the token starting at each position, or ``_MERGED_MARKER`` if none.

        Each iteration merges the lowest-rank pair in every piece. It rescans all unfinished
        pieces in full, so this works best for many short pieces.
        """
        positions = np.arange(len(ids), dtype=np.int32)
        result = np.full(len(ids), _MERGED_MARKER, np.int32)
        ranks = self._ranks(ids, np.roll(ids, -1))
        while len(ids):
            starts = np.flatnonzero(np.diff(piece_indices, prepend=-1))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(ids))
            )
            active = min_ranks != _NO_RANK
            result[positions[~active]] = ids[~active]
            pair_starts = np.flatnonzero(active & (ranks == min_ranks))
            pair_starts = _select_non_overlapping_pairs(pair_starts, pair_starts + 1)
            ids[pair_starts] = self.merged[ranks[pair_starts]]
            active[pair_starts + 1] = False
            changed = np.zeros(len(ids), bool)
            changed[pair_starts] = changed[pair_starts - 1] = True
            active = np.flatnonzero(active)
            ids = ids[active]
            ranks = ranks[active]
            piece_indices = piece_indices[active]
            positions = positions[active]
            changed = np.flatnonzero(changed[active])
            ranks[changed] = self._ranks(
                ids[changed], ids.take(changed + 1, mode="wrap")
            )
        return result

    def _merge_by_rank(self, ids: np.ndarray) -> np.ndarray:
        """Merge long pieces in O(n log n) using a linked list of symbols and a min-heap of ranks.

        The output matches :meth:`_merge_in_step`, but each iteration only visits the pairs of
        one rank and their neighbours.
        """
        positions = np.arange(len(ids), dtype=np.int32)
        prev_pos = np.roll(positions, 1)
        next_pos = np.roll(positions, -1)
        rank_heap, pending_by_rank = [], {}

        def enqueue(starts: np.ndarray) -> None:
            ranks = self._ranks(ids[starts], ids[next_pos[starts]])
            order = np.argsort(ranks)[: np.count_nonzero(ranks != _NO_RANK)]
            unique_ranks, offsets = np.unique(ranks[order], return_index=True)
            for rank, group in zip(
                unique_ranks.tolist(), np.split(starts[order], offsets[1:])
            ):
                if rank not in pending_by_rank:
                    heappush(rank_heap, rank)
                pending_by_rank.setdefault(rank, []).append(group)

        enqueue(positions)
        while rank_heap:
            rank = heappop(rank_heap)
            starts = np.unique(np.concatenate(pending_by_rank.pop(rank)))
            starts = starts[
                _pair_keys(ids[starts], ids[next_pos[starts]]) == self.pairs[rank]
            ]
            if len(starts):
                starts = _select_non_overlapping_pairs(starts, next_pos[starts])
                right_pos = next_pos[starts]
                ids[starts], ids[right_pos] = self.merged[rank], _MERGED_MARKER
                next_pos[starts] = next_pos[right_pos]
                prev_pos[next_pos[starts]] = starts
                enqueue(np.concatenate([prev_pos[starts], starts]))
        return ids

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up merge ranks. No merge starts with an end-of-word token, so none spans pieces."""
        return self.pairs.get_indexer(_pair_keys(left, right)).astype(np.uint32)

    def _split_exactly(self, text: str) -> list[str]:
        pre_tokens = self.pre_tokenizer.pre_tokenize_str(
            self.normalizer.normalize_str(text)
        )
        return [_decode_byte_level(piece) for piece, _ in pre_tokens]


def _decode_byte_level(spelled: str) -> str:
    return (
        spelled.translate(_UNICODE_TO_BYTE).encode("latin-1").decode(errors="replace")
    )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _select_non_overlapping_pairs(
    left_pos: np.ndarray, right_pos: np.ndarray
) -> np.ndarray:
    """Return the left positions of the pairs to merge, resolving overlaps from left to right."""
    indices = np.arange(len(left_pos))
    run_starts = np.maximum.accumulate(
        np.where(left_pos == np.roll(right_pos, 1), 0, indices)
    )
    return left_pos[(indices - run_starts) % 2 == 0]
