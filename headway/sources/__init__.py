"""Readers for landed feed tables, feed CSV files, feed archives and realtime snapshots."""
