"""Source schemas, the feed registry and readers."""
