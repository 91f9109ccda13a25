"""Column expressions shared by the jobs: time parsing, calendar, price spread, rounding."""
