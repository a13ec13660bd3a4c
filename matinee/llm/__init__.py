"""Text corpus preparation for language model training: filtering, deduplication, scanning and mixing.

Operators take a DataFrame of documents with a `text` column and, if they compare documents, an
integer `doc_id` column. Unless documented otherwise, all operators follow these rules:

- Null text is treated as an empty string. Texts are never truncated, regardless of length.
- Each input row produces one output row, so duplicates are preserved and an empty input produces an
  empty result with the usual schema.
- Operators that add columns overwrite existing columns of the same name and preserve all others.
"""
