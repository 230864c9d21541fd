"""Readers for trip files, saved count tables and typed tables."""
