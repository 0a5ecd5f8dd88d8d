"""Writers for key-value stores and message topics."""
