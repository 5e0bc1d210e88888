"""Storage-agnostic DataFrame transformations and model fitting."""
