"""The embedding and language models that the operators call."""
