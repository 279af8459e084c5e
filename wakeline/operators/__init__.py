"""Generic distributed operators, independent of the vessel domain and of storage locations."""
