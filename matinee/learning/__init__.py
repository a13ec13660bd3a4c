"""Models trained on user actions, the catalog and the stock feeds."""
