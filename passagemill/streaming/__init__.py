"""Structured Streaming versions of the embedding, indexing, search and chat jobs."""
