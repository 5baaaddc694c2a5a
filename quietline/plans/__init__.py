"""End-to-end jobs, reports and audits composed from the operators."""
