"""Congestion windows and the metrics derived from them."""
