"""Team-building analytics: teammate co-occurrence, team composition and move availability."""
