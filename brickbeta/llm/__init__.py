"""Transformations that prepare a text corpus for language model training.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. Null text is treated as empty, and
invalid UTF-8 bytes as replacement characters. Transformations that add columns overwrite existing columns of the
same name and preserve the rest. Empty input produces an empty result with the usual output schema.

Nothing else in the library depends on this package.
"""
