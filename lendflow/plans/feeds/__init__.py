"""New titles by category: search lists, RSS feeds and cover galleries."""
