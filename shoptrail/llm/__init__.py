"""Corpus preprocessing for LLM training: filtering, deduplication, scoring and tokenization.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column.
Unless documented otherwise, they all handle edge cases the same way:

- There is one output row per input row, so duplicates are preserved and empty input gives empty output.
- A null ``doc_id`` is passed through, and null text is treated as an empty string.
- Texts are never truncated. Invalid UTF-8 bytes are treated as U+FFFD.
- Other input columns are never read or returned, so their names cannot collide with output columns.
  The ``drop_`` functions instead return the input columns unchanged.
"""
