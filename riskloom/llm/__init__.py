"""Preparation of text for language-model training, as Spark jobs.

Every module here is one operator (DataFrame in, DataFrame out) with the
job that applies it to a whole table.  Nothing else in the library imports
this subpackage.
"""
