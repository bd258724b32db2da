"""Preparation of text corpora for training language models.

Every module holds one operation on plain DataFrames; ``queries`` wires them
to tables in a folder.
"""
