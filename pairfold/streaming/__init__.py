"""Structured Streaming versions of the batch filters, features and audits.

Each job takes a stream and an output directory and returns the started query. When restarted with
the same directory, it resumes from its checkpoint with exactly-once semantics. No watermarks are
used, so late lab results are never dropped. Feature tables are static while a job runs.
"""
