"""Text corpus preparation for model training: filtering, deduplication, tokenization, batching."""
