"""Readers and writers: thread exports, the labelled CSV, topics and the store."""
