"""Operators for preparing text, page and vector tables as model training data."""
