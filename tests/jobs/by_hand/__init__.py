"""Job tests with hand-computed expected results on small datasets covering ties, nulls and boundary values."""
