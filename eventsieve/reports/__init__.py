"""Read-only analyses of feeds, events, visits and users."""
