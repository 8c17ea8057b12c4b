"""Structured Streaming jobs over the live stock stream and the export landing folder."""
