"""Operators that prepare text corpora for language-model training.

Nothing else in the library depends on this subpackage. Each operator selects only the columns it
needs, so extra input columns never collide with its internal column names.
"""
