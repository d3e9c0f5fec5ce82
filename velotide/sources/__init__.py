"""Data sources and sinks: landing files, exports, a relational database and the warehouse."""
