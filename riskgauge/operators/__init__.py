"""Stateless DataFrame-to-DataFrame transformations that do not read from storage."""
