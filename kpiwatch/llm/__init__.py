"""Operators that prepare text for language-model training: cleaning, de-duplication, mixing, tokens, sharding, search."""
