"""Readers and writers: input tables, landed archive files, feed pages, the load ledger and the event table."""
