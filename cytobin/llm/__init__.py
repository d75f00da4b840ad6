"""Prepare text corpora for training language models: filter, deduplicate, decontaminate and pack.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless documented
otherwise, they all handle edge cases the same way:

- Null text is treated as empty, and text is never truncated.
- Each input row produces its own output row, even if its id is null or duplicated.
- Other columns are never read, so their names can't collide with output columns. Functions that return
  documents pass those columns through unchanged.
- An empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
