"""DataFrame-to-DataFrame operators. Publishing results is left to `costloom.plans`."""
