"""Operators that prepare text for language-model training: cleaning, filtering,
duplicate search, scoring and packing of documents."""
