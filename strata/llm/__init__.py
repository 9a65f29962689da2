"""Corpus preparation for language-model training: scoring, tokenizing, deduplication,
decontamination, filtering and sharding of document tables.

Every operator takes a table with an id and a text column and ignores all others.
"""
