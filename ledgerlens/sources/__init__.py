"""Reading and writing profiles, CSV files and ad-hoc SQL over a profile."""
