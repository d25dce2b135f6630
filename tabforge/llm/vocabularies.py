"""Public tokenizer vocabularies. Files are read on the driver, so executors do not need a copy."""

import base64
import os
from pathlib import Path

import tiktoken

from tabforge.errors import MissingInputError

# Pre-tokenization regex used by the public byte-level BPE vocabularies.
BYTE_BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MissingInputError(
            f"name the folder that holds {name}, or set TOKENIZER_DIR"
        )
    return os.path.join(folder, name)


def load_ranks(path: str, pattern: str = BYTE_BPE_PATTERN) -> tiktoken.Encoding:
    """Load a tiktoken rank file as an encoding named after the file, with no special tokens."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        Path(path).stem, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
