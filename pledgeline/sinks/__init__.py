"""Writers that publish results atomically and are safe to retry."""
