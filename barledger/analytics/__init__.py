"""Market analysis on the stored daily bars."""
