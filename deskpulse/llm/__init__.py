"""Operators that prepare large text collections for training language models.

Each module holds one operator with its own general interface; ``jobs`` holds
one function of ``(spark, location)`` per operator that applies it to a whole
table.  Nothing outside this package depends on it.
"""
