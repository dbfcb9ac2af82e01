"""Operators for preparing language-model training data: scans, de-duplication, formatting and packing."""
