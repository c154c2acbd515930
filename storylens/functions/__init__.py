"""Column expressions shared by the jobs (JSON typing, text, HTML, bytes)."""
