"""Operators that turn a web crawl into training data for a language model.

Document DataFrames have an integer ``doc_id`` column and a ``text`` column. Unless an operator
documents otherwise:

- Reports have one row per input row, so empty input produces an empty report.
- Rows are identified by the composite key of id and text. Ids may therefore be null or duplicated,
  and duplicate rows get the same result.
- Null text is treated as empty. Texts are processed in full and never truncated.
- Other columns are never read, regardless of their names. Filters pass them through unchanged.
"""
