"""Raw sources: the landing zone, declared schemas and landing-time slices."""
