"""Named queries over a property graph, each a single DataFrame plan."""
