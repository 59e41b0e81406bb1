"""Accuracy checks for decisions to send or suppress alerts."""
