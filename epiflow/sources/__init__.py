"""Readers and writers: landed tables, feed file layouts, database snapshots, messages."""
