"""Structured Streaming jobs that keep batch results current as input files land."""
