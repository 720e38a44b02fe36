"""Language identification with a byte-level bidirectional GRU."""

from riskloom.llm.language.identifier import UNDETERMINED, LanguageIdentifier

__all__ = ["UNDETERMINED", "LanguageIdentifier"]
