"""Models for imputing missing trip values and profiling stations."""
