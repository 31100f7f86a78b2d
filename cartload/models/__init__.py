"""Models trained on the store's orders and catalog."""
