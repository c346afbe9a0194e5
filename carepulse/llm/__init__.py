"""Training-data operators: tokenising, deduplication, filtering, search and packing of documents."""
