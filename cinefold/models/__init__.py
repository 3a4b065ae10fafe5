"""Models trained on the catalog and evaluated on held-out rows."""
