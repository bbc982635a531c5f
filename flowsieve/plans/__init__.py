"""End-to-end jobs. Each takes tables and folders, and writes output that reruns safely replace."""
