"""Training-data operators: deduplication, privacy, quality, extraction, archives, tokens and packing."""
