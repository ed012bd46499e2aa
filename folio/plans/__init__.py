"""Side-effecting plans: the warehouse tables and the jobs that load and refresh them."""
