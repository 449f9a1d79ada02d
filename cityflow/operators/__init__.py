"""General-purpose DataFrame operators that stay parallel on heavily skewed keys."""
