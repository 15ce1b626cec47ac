"""Models trained on the catalog and its history."""
