"""Operators that prepare a text corpus for language-model training.

The input is a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless
documented otherwise, operators handle edge cases as follows.

- Null text is treated as empty. Null or duplicate ``doc_id`` values are passed through as is.
- A "per document" result has one row per input row, so empty input produces an empty result.
- Other columns are never read, regardless of name, and filters pass them through unchanged.
- Each text is processed in full. A task needs enough memory for a few megabytes of text or for
  the longest document, whichever is larger.
"""
