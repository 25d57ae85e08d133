"""Readers of the landed tables and text lines, and writers of derived files."""
