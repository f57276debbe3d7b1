"""I/O for CSV feeds, stored results, manifests, warehouse tables and scratch space."""
