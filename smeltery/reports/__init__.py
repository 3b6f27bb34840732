"""Read-only analyses of the feed, Bronze, Gold and the run log."""
