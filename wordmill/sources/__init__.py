"""Readers that turn tables and files into the library's logical tables."""
