"""Change history derived from the feed, since the stored table keeps only the current state."""
