"""Column-level building blocks: photometry, sky cells, chunk layout and distances."""
