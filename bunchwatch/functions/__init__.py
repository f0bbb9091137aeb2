"""Column expressions that handle malformed feed values without failing the job."""
