"""Preparation of text corpora for training language models.

Each module is one operation over DataFrames; ``jobs`` applies them to a folder of stored
tables.
"""
