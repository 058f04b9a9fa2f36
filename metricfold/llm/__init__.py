"""Operators for preparing text corpora: search, de-duplication, filtering, mixing and encoding."""
