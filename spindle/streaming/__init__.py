"""Structured Streaming versions of the counting, indexing, search and upsert jobs.

Each job reads a folder as a stream of arriving files, keeps its progress and state in a
checkpoint folder, and writes results that survive restarts: a file sink for appended rows,
or a keyed table (:mod:`spindle.streaming.keyed_table`) for results that change.
"""
