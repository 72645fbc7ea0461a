"""Word and message embeddings, and similarity search over stored embeddings."""
