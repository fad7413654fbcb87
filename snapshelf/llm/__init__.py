"""Operators for preparing language-model training data: quality and toxicity
scores, near-duplicate and repeated-passage removal, fingerprints, exact code
search, source mixing, token counts, tokenisation and chat formatting."""
