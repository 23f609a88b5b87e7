"""Operators that prepare text corpora for training language models.

Documents are rows with an id and a text.  Every operator takes a DataFrame and returns a
new one with the id and its own columns only, so further input columns never clash with
the result.  A null text counts as an empty one.
"""
