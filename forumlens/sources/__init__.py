"""Readers and writers: stored tables, landed polls, classifier output and CSV exports."""
