"""Readers for stored tables, message feeds and logger files, each with a declared schema."""
