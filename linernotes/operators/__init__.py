"""Generic DataFrame-to-DataFrame operators with no music-specific logic."""
