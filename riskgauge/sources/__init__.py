"""Readers and writers for input tables, raw bar files, landing directories and saved results."""
