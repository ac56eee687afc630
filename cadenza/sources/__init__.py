"""Reading stored tables and raw files; writing copies, layouts and exports."""
