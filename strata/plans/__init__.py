"""The warehouse model: silver and gold builds and the configured checks."""
