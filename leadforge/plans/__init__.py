"""Whole jobs composed from the operators: batch enrichment, run metrics and site-size guesses."""
