"""Structured Streaming versions of the loads: ratings ingest, daily activity, infobox upsert.

Each job keeps its progress in a checkpoint folder, so a restart after a
stop resumes where it left off, neither losing nor repeating rows.
"""
