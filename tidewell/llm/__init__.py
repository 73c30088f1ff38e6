"""Preparation of language-model training data: cleaning, deduplication, decontamination, mixing
and chat formatting of text tables at corpus scale."""
