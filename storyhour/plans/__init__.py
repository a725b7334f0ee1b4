"""End-to-end jobs that compose operators with table reads and writes."""
