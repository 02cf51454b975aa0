"""DataFrame-to-DataFrame operators used by the jobs in :mod:`toxlake.plans`."""
