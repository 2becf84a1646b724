"""Structured Streaming forms of the archive and feed loads."""
