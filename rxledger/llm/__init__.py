"""Preparation of text corpora for training language models: sharding, secret
and licence scans, decontamination, quality and toxicity scores, tokenized
output, near-duplicate removal and edit-sensitive fingerprints."""
