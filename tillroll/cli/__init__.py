"""Command-line interface: ``main`` parses the arguments and ``commands`` runs the jobs."""
