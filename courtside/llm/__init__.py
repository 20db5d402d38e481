"""Operators that prepare text corpora for language-model training.

Every operator takes a documents DataFrame (a key column and a text column)
and returns a DataFrame; ``jobs`` applies them to a folder of landed tables.
"""
