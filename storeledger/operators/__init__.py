"""DataFrame-to-DataFrame operators over warehouse tables and event streams."""
