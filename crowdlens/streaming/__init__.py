"""Structured Streaming jobs: shard files arriving in a folder, and the re-scrape feed."""
