"""Raw feed declarations, typed file scans and the layouts deliveries arrive in."""
