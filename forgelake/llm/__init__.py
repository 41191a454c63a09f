"""Operators that prepare a text corpus for training a language model. Nothing else in the library depends on them.

Unless documented otherwise, each operator takes a DataFrame with ``doc_id`` and ``text`` columns, and:

- reads only those columns, so other columns may be null or have any name;
- treats null text as an empty string and never truncates its input;
- drops rows with a null ID, since the output could not reference them;
- returns an empty DataFrame with the usual output schema for empty input.
"""
