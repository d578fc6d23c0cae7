"""Readers and writers: landed files, landing listings and the pipeline tables."""
