"""Readers and writers for the catalogue, message and visit tables."""
