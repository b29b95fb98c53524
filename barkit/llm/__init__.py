"""Operators that prepare text for language-model training: count, clean, deduplicate, select, mix, format."""
