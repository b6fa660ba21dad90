"""Operations on text and embedding corpora: deduplication, filtering, tagging, tokenising, packing."""
