"""Readers, writers and stored-table layout for the bank tables."""
