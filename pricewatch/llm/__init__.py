"""Corpus operators for preparing language-model training data.

Each module holds one operator with its own interface and one job of
``(spark, root)`` that applies it to the whole table it is meant for. Nothing
else in the library imports this subpackage.
"""
