"""DataFrame -> DataFrame building blocks of the transit jobs."""
