"""Writers for message topics, the bar archive, snapshots and the search index."""
