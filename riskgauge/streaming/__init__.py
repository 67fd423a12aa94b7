"""Incremental jobs that update stored tables as new files arrive."""
