"""Readers and writers: landed tables, raw measurement text, model files."""
