"""End-to-end jobs, from raw input to stored results, that can be restarted after an interruption."""
