"""Readers for input tables, manually maintained sheets and archive service responses."""
