"""Idempotent writers for Hadoop-compatible file systems. Reruns overwrite rather than append."""
