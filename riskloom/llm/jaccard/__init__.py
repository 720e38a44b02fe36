"""An exact self-join of documents on the Jaccard similarity of their word shingles."""

from riskloom.llm.jaccard.join import (
    drop_near_duplicates,
    link_counts,
    similarity_classes,
)
from riskloom.llm.jaccard.shingles import Similarity

__all__ = ["Similarity", "drop_near_duplicates", "link_counts", "similarity_classes"]
