"""Training-corpus preparation: dedup, filtering, mixing, tokens and formatting."""
