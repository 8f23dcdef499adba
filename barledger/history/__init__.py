"""Track price changes across snapshots and build long-term price histories from them."""
