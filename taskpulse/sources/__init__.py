"""Readers for the change archive, the change topic and serving-table snapshots."""
