"""Row-level changes, skew-proof ranks and joins against small tables, as DataFrame functions."""
