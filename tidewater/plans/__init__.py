"""End-to-end jobs that bind the tables to the operators, one module per domain."""
