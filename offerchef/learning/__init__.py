"""Per-company models trained on master data, offers and call logs."""
