"""Token alignment between two tokenizers over a corpus, for distillation and vocabulary transfer."""

from riskloom.llm.alignment.corpus_alignment import Alignment

__all__ = ["Alignment"]
