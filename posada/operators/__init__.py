"""DataFrame-to-DataFrame operators: parsing, typing, linking, graph work."""
