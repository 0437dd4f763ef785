"""Readers and writers: landed feeds, topic files, relational sources, lake tables, streams."""
