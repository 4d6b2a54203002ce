"""What the jobs need from their surroundings: a session, its limits, and shared folders."""
