"""Preparation of text for language-model training: licence scans, filtering, deduplication,
decontamination, token counts, byte-pair encoding, chat formatting.

Each module holds one operator on DataFrames; ``queries`` applies them to stored tables.
"""
