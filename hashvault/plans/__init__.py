"""Entity specs, the standard vault model, building, storing and refreshing."""
