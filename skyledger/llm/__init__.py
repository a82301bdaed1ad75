"""Operators that prepare a text corpus for training language models.

They take *documents*: a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, all operators follow these rules:

- Null text is treated as empty, and a null id is treated as a regular id.
- Every row is processed in full, regardless of its length or how often it is duplicated.
- Other columns are ignored regardless of name; functions that return documents pass them through.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
