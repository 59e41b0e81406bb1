"""Completeness and timeliness of alert delivery to the inbox."""
