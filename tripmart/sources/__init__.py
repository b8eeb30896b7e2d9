"""Readers for landed files, and the stored tables that jobs write to."""
