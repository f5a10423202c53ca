"""Data quality profiling, scoring, validation rules and gates for incoming data."""
