"""Readers and writers: input tables, CSV, word lists, web pages and stored results."""
