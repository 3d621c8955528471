"""Text preprocessing for language models: filtering, deduplication, masking, mixing, tokenization and packing.

Each operator is a DataFrame function in its own module, and ``queries`` applies them to a data directory.
Nothing else in the library depends on this package.
"""
