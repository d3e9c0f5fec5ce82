"""Pipeline steps as pure DataFrame transformations, shared by the batch and streaming jobs."""
