"""Models fitted to the order history."""
