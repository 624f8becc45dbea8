"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Each operator reads only the specified columns.
Any columns it adds overwrite input columns of the same name.
"""
