"""DataFrame operators that Spark lacks, designed so that no hot key ends up in a single task."""
