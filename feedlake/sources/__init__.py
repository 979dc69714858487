"""Readers: relational source tables and the JSON topic archive."""
