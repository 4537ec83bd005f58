"""Table-backed storage for model versions, stage pointers and the run log."""
