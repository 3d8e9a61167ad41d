"""Corpus preprocessing for language model training: filtering, deduplication, tokenization and sequence packing.

Operators take a DataFrame with a `text` column, plus an integer `doc_id` if they compare documents.
All other columns are passed through, unless an output column of the same name overwrites them.
"""
