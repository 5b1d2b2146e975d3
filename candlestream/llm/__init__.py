"""Operators that prepare text for language-model training: filters, duplicate removal, packing, tokens and extraction."""
