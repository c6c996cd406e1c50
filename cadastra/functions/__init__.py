"""Column expressions shared by the jobs (cleaning, rounding)."""
