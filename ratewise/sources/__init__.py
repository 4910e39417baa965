"""Readers and writers: typed tables, raw ``::`` text exports and snapshots."""
