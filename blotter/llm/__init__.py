"""Prepare text corpora for training language models: scan, filter, deduplicate, mix, tokenize and shard.

The rest of the library doesn't depend on this package.
"""
