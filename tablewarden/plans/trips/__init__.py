"""Range queries over a large time series of taxi trips, and the storage layouts that optimize them."""
