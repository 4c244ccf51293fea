"""Column expressions used by the jobs; every function returns a ``Column``."""
