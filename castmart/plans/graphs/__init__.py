"""Graph analytics on games and accounts."""
