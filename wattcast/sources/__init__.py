"""Scans of the raw tables and the cleaned series built from them."""
