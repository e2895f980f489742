"""Data sources: delivered files, the line archive and staged tables."""
