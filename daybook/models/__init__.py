"""Models trained on the stored sessions."""
