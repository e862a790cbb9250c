"""Preparation of training data for language models.

Every module holds one operator that takes and returns DataFrames; ``jobs`` applies
them to whole tables. Operators read only the columns they name, so further columns
of their input never clash with theirs.
"""
