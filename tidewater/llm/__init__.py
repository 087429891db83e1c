"""Operators that prepare text and vectors for training language models.

Each module holds one operator: DataFrame in, DataFrame out.  ``queries``
applies them to the tables of an input folder.  Nothing else in the library
depends on this subpackage.
"""
