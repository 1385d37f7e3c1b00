"""Operators that prepare a text corpus for training a language model.

Unless documented otherwise, each operator takes documents with `doc_id` and `text` columns, and

- treats null text as empty, and processes the full text without truncation;
- produces a result for every row, including duplicate rows and rows with null or duplicate IDs;
- returns an empty result with the usual schema for empty input;
- ignores all other columns, regardless of name. Filters pass them through unchanged.
"""
