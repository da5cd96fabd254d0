"""Operators that prepare text for training language models: cleaning, filtering, de-duplication, packing."""
