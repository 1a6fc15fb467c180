"""Reports on offers, article master data, model runs and published recipes."""
