"""Operators that turn a crawled corpus into training data: deduplication, filtering,
masking, text extraction, tokenised files and packed sequences."""
