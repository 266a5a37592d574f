"""Job definitions and config file parsing."""
