"""Readers and writers: landed files, external and catalog tables, document stores, topics."""
