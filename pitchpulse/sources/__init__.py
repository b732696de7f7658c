"""Readers for the source relations and roster files."""
