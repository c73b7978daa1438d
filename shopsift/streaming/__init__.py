"""Structured Streaming jobs whose results are unaffected by input order, batch boundaries or duplicate delivery."""
