"""Operators that prepare text corpora for training language models.

Every operator takes and returns Spark DataFrames, works on whole tables and whole texts, and
has its own module; ``pitwall.llm.queries`` applies each one to the tables of a folder.
"""
