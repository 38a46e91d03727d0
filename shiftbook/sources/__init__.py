"""Readers, writers and the sheet import."""
