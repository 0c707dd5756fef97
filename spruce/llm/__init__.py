"""Operators that prepare large text corpora for training language models:
near-duplicate search, exact top-k search, decontamination, chat windows, URL
judging, toxicity scores, removal of repeated passages, packing, token files
and main-text extraction. ``jobs`` applies each of them to a whole table."""
