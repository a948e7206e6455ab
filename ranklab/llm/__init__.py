"""Operations that prepare text and vectors for training language models.

Each module holds one operation: packing, deduplication of several kinds, toxicity
scoring, sampled tokenisation and the search for personal data.  Nothing else in the
library imports this package.
"""
