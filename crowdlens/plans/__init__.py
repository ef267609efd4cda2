"""The jobs: ingest, load, staging, marts, checks, refreshes, audits and analyses."""
