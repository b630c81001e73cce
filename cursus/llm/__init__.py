"""Operators that prepare text and vectors as training data for language models.

Nothing else in the library depends on this package.
"""
