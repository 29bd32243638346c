"""Schemas, source readers, extract parsing and warehouse storage."""
