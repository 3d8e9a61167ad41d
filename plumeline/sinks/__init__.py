"""Writers whose output appears all at once and stays the same when a write is repeated."""
