"""Preparation of text for training language models.

Each module holds one operator on Spark DataFrames: near-duplicate search over
embeddings and over text fingerprints, token counting, web-archive revisits,
chat formatting, source mixing, a quality classifier, quality rules, language
identification and BPE encoding.  ``queries`` applies them to whole tables.
"""
