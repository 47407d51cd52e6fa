"""Operators for preparing language model training data from a large text corpus.

Documents are rows with an integer `doc_id` and a `text` column. All operators follow the same input rules:

- Null text is treated as an empty string, and text is never truncated.
- Rows with a null `doc_id` cannot be referenced and are ignored.
- Rows are deduplicated by `doc_id`, keeping the row with the lexicographically greatest text.
- Other columns are ignored regardless of name, and filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.

Multi-step results are materialized in the shared scratch folder, so losing an executor only recomputes part of
one step. Nothing else in the library depends on this package.
"""
