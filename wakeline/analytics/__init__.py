"""DataFrame transformations for auditing, profiling and reporting on vessel data."""
