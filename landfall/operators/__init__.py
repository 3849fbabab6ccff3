"""DataFrame operators that work the same on streams and on tables."""
