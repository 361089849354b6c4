"""DataFrame-to-DataFrame operators: the building blocks of every job."""
