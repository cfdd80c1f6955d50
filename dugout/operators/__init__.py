"""General table operators: histories, home-away pairing, deduplication, imputation, splits, sketches."""
