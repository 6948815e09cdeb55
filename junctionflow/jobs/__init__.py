"""Batch jobs that write data: exports, publishing and store maintenance."""
