"""Readers and writers. Paths may be any Hadoop-compatible URI."""
