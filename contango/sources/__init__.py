"""Input readers, vendor response parsing, and the store and report writers."""
