"""Column expressions shared by every operator (tokens, keys, trimming)."""
