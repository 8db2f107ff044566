"""Table-level jobs: extraction, stored state, maintenance, sentiment and reports."""
