"""Operators that turn landed text, pages, conversations and vectors into training data."""
