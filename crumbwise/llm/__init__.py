"""Operators for preparing text corpora: duplicates, leaks, quality, licences, shards, tokens, language, toxicity, hosts."""
