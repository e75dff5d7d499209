"""Operators that prepare a text corpus for language model training.

Operators read documents from the `doc_id` and `text` columns, or vectors from `vec_id` and `vector`, and ignore
all other columns regardless of name. Null text is treated as empty, null or duplicate `doc_id` values are handled
like any other, texts are never truncated, and empty input produces empty output. Each operator's docstring
describes how it breaks ties.
"""
