"""Readers and writers: text folders, tab-separated lines, Avro, SequenceFiles, catalog tables."""
