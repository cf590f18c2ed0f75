"""Keyed replica tables, the progress table and the shared folder for job state."""
