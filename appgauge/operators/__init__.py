"""Skew-resistant DataFrame operators that Spark lacks, designed so that a hot key does not overload one task."""
