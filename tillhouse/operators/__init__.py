"""Relational operators that preserve parallelism on data with skewed keys."""
