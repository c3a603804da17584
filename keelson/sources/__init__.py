"""Readers for stored tables, landed change pages and document blobs, and
the snapshot store that the sync jobs write to."""
