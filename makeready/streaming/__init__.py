"""Structured Streaming jobs that maintain live tables.

Each job owns a folder. Its ``follow`` method takes raw streams and returns a stream writer, on
which the caller sets a trigger, and its ``read`` method returns the current table. When restarted
on the same folder, a job resumes from its checkpoint without losing or duplicating rows.

Entries can arrive weeks late and must still be processed, so no job uses a watermark.
"""
