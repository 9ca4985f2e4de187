"""Sources and sinks: landing datasets, CSV landing layout, warehouse tables, the event topic."""
