"""DataFrame-to-DataFrame operators: cleaning, trips, zones, clustering, profiling and time views."""
