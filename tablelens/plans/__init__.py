"""Physical plan helpers for skew handling, lineage truncation and fault tolerance."""
