"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library imports this subpackage. Besides NumPy and PyArrow, it requires xxhash and tokenizers.
"""
