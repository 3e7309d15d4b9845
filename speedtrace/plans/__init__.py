"""End-to-end jobs: points, documents and analytic tables built from the
landed message dumps and report tables."""
