"""Setting up, exporting, repairing and purging the stored tables."""
