"""Readers for the event feeds, warehouse snapshots and holiday calendar."""
