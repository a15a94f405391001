"""Readers and writers: declared tables, CSV, ordered JSON, sinks."""
