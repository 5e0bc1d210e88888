"""Structured Streaming jobs.

Each `start_*` function takes a streaming DataFrame and a folder for its checkpoint and outputs. When restarted on
the same folder, a job resumes from its checkpoint without losing or duplicating rows. With a trigger `interval` such as
"1 second" it runs until stopped; without one it processes the available data and terminates.
"""
