"""Operators that prepare training data for language models.

No other part of the library imports this package or runs Python inside Spark tasks.
"""
