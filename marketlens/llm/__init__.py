"""Corpus preparation for language-model training: filtering, deduplication, mixing and tokenising.

Operators take and return DataFrames; ``marketlens.llm.queries`` applies them to
whole ``documents`` and ``pages`` tables.
"""
