"""Readers and writers: input tables, text lines and whole files, SequenceFile containers and
tab-separated text."""
