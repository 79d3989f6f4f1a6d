"""Pipeline jobs that compose operators, read and write warehouse tables, and report their results."""
