"""Operators that prepare text corpora for language-model training: quality
rules, near-duplicate and line removal, benchmark decontamination, language and
toxicity scores, URL filters, web archives, resharding and sequence packing."""
