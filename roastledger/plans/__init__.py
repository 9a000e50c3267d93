"""Sales analysis batch jobs, implemented as DataFrame transformations."""
