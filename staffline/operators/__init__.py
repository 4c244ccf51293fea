"""DataFrame operators shared by the jobs; every function returns a ``DataFrame``."""
