"""Readers and writers for the catalogue tables and the landing folder."""
