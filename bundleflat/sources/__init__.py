"""Readers and writers: the object store, bundle files, request logs and JDBC tables."""
