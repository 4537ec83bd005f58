"""Prepare text corpora for training language models: read, score, filter, deduplicate and tokenize.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless an operator documents otherwise:

* it returns one row per input row, including duplicates, and no rows for an empty corpus;
* null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD;
* texts are never split or truncated, so task memory scales with the longest text;
* other columns pass through unchanged, including nulls, unless overwritten by an output of the same name;
* a word is a run of characters other than ASCII whitespace.
"""
