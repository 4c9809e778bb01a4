"""DataFrame -> DataFrame steps of the pipeline; none does I/O or reads the clock."""
