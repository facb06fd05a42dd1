"""Readers and writers for posts, stores and result tables."""
