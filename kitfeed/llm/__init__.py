"""Preparing training data for language models: cleaning, de-duplication, scoring, packing."""
