"""Jobs that prepare text for training language models: deduplication, filtering, scoring and packing."""
