"""Structured Streaming jobs that process files as they arrive in a folder.

Each job starts a query and returns it. The checkpoint is stored in the output folder, so restarting
with the same folders resumes where the query stopped, without losing or duplicating rows.
"""
