"""Sheet discovery and validation, edit detection, and tracker and template hierarchies."""
