"""Input file readers and the warehouse tables that the jobs maintain."""
