"""Structured Streaming jobs: continuous silver ingest, merge by id and page landing.

Each job keeps its progress in a checkpoint folder, so a stopped query started again with the
same checkpoint resumes where it left off and every input row takes effect exactly once.
"""
