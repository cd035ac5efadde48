"""LLM training data preparation: text extraction, language ID, deduplication, PII handling, mixing, tokenization.

Nothing else in the library imports this package. It requires numpy, pyarrow, pandas, regex and xxhash.
"""
