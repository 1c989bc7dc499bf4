"""Algorithms on the bipartite user-device and user-item graphs."""
