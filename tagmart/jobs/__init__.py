"""Runnable jobs: each takes a session and the folder holding the source
tables, builds what it needs from the raw sources, and returns a DataFrame."""
