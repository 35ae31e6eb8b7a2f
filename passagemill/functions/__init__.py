"""Column expressions for text, vectors and prompts, and NumPy helpers for Arrow tasks."""
