"""Document scoring with a hashed maximum-entropy language model trained on the corpus itself."""

from riskloom.llm.lm.maxent import Settings
from riskloom.llm.lm.scoring import LanguageModel

__all__ = ["LanguageModel", "Settings"]
