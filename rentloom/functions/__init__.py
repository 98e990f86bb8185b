"""Native column expressions for listing text, numbers, timestamps and prices (no Python UDFs)."""
