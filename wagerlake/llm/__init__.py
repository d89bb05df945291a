"""Operators that prepare text corpora for training language models: quality
rules, deduplication, decontamination, personal-data surrogates, scoring,
web archives, page extraction and subword encoding."""
