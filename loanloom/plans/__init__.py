"""Batch jobs: each reads its inputs, applies operators and writes its outputs."""
