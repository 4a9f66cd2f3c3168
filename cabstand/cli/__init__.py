"""Command-line interface, with one command per scheduled or ad hoc job."""
