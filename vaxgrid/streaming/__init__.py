"""Structured Streaming jobs: message reshaping and document-store maintenance."""
