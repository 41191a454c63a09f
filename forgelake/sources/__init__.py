"""Data sources: the remote archive, the landing directory, exported tables and the warehouse itself."""
