"""End-to-end jobs that read, transform and publish data. They are safe to rerun after an interruption."""
