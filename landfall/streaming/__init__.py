"""Starting streaming queries, their sinks and their progress records."""
