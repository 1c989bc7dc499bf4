"""Supervised and unsupervised models trained on the event log."""
