"""Readers for the input tables, files and folders, and the text sinks."""
