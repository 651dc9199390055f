"""Typed scans of the warehouse tables and the writers that publish results."""
