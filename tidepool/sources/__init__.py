"""Readers: landed files, delimited text, JSON, reports, documents, pages."""
