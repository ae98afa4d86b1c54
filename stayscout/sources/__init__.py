"""Readers and writers: typed tables, raw releases, downloads, reports and stored tables."""
