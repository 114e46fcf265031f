"""Operators that prepare text, vectors and conversations as training data for language models.

Nothing else in the library depends on this package.
"""
