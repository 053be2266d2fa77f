"""Job wiring: input tables of a folder, scheduled jobs, one function per job, reference SQL."""
