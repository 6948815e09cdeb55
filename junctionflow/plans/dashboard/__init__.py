"""Queries for the dashboard."""
