"""End-to-end jobs built from the operators: detection, seeding, monitoring, reports."""
