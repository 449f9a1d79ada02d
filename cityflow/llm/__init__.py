"""Corpus preparation for language model training: filtering, deduplication, counting and packing.

Every operator takes a DataFrame with `doc_id` and `text` columns and handles edge cases consistently:

* Null text is treated as an empty string. There is no length limit, and text is never truncated.
* Each row is one document. Null or duplicate `doc_id` values are passed through, and duplicate rows count as
  separate documents with identical text. When selecting the smallest ID, nulls sort last.
* Other columns are never read, regardless of their names. The `drop_*` functions return them unchanged.
* Empty input produces an empty result.
"""
