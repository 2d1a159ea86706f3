"""End-to-end jobs that read tables, chain operators and models, and write or return the result."""
