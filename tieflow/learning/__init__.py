"""Machine learning models trained on graph structure."""
