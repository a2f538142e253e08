"""Corpus preparation for LLM training: filtering, deduplication, tokenization and data layout.

The operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless
documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- invalid UTF-8 bytes are treated as the replacement character;
- null and duplicate `doc_id` values are allowed, and every row gets its own result;
- other columns are ignored, or passed through unchanged by filters, regardless of their names;
- empty input produces empty output.

Nothing else in the library imports this package.
"""
