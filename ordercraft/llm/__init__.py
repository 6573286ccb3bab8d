"""Preparation of text corpora for training language models: deduplication, quality
and licence rules, chat formatting, mixing of sources and packing into sequences."""
