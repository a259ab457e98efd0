"""Models trained on complaint narratives and on complaint and recall history."""
