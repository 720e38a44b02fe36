"""Tokenization utilities: byte-pair encoding, training sequence packing, and compressed token id files."""
