"""Continuous versions of the extract and ingest jobs (Structured Streaming).

Each stream reads files as they land in a folder, keeps its progress in a checkpoint
folder (so a restart neither repeats nor skips input) and writes through an exactly-once
file sink.  Verbatim repeats of a measurement that arrive in later files are removed with
streaming de-duplication on the key (state kept in the checkpoint's state store).
"""
