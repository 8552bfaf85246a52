"""Structured Streaming jobs over call exports that land as files.

Every job reads Parquet files from a landing folder with a declared schema,
keeps its progress (and any state) in a checkpoint folder, and writes
idempotently, so a stopped job restarted on the same checkpoint resumes
where it left off without losing or repeating rows.
"""
