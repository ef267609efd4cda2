"""Readers and writers of campaign shards, the lake file and the raw table."""
